SELECT
    club_id, endpoint,
    count(document) AS good,
    count(*) - count(document) AS refused,
    sum(len(items))::BIGINT AS items
FROM exchanges
GROUP BY club_id, endpoint
