WITH judged AS (
    SELECT
        ord, club_id, run_id, endpoint, fixture_id, attempt,
        CASE
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT good THEN 'bad_body'
            WHEN (document -> '$.errors')::VARCHAR
                NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'api_error'
        END AS problem
    FROM exchanges
)
SELECT
    *,
    EXISTS (
        SELECT 1 FROM judged AS later
        WHERE later.ord > failed.ord AND later.problem IS NULL
            AND later.club_id = failed.club_id AND later.run_id = failed.run_id
            AND later.endpoint = failed.endpoint
            AND later.fixture_id IS NOT DISTINCT FROM failed.fixture_id
    ) AS recovered
FROM judged AS failed
WHERE problem IS NOT NULL
