SELECT
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start,
    endpoint,
    count(*) AS requests,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status <> 429 AND http_status <> 200) AS failed,
    count(*) FILTER (attempt > 1) AS retries,
    min(requests_remaining) AS min_remaining
FROM exchanges
GROUP BY window_start, endpoint
