SELECT
    v.*,
    count(*) AS played,
    count(*) FILTER (result = 'W') AS wins,
    sum(goals_for)::BIGINT AS goals_for,
    sum(goals_against)::BIGINT AS goals_against
FROM matches AS m
JOIN dim_venue AS v ON v.club_id = m.club_id AND v.venue_id = m.venue.id
WHERE result IS NOT NULL
GROUP BY ALL
HAVING played >= 2
