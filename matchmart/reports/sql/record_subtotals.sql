SELECT
    club_id,
    grouping(season, competition, side)::INT AS summed_over,
    season, competition, side,
    count(*) AS played,
    count(*) FILTER (result = 'W') AS wins,
    count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = 'L') AS losses,
    sum(goals_for)::BIGINT AS goals_for,
    sum(goals_against)::BIGINT AS goals_against
FROM matches
WHERE result IS NOT NULL
GROUP BY club_id, CUBE (season, competition, side)
