SELECT
    club_id, season,
    count(result) AS played,
    count(*) FILTER (result = 'W') AS wins,
    count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = 'L') AS losses,
    sum(if(result IS NULL, 0, goals_for))::BIGINT AS goals_for,
    sum(if(result IS NULL, 0, goals_against))::BIGINT AS goals_against,
    if(played = 0, 0, wins / played * 100) AS win_rate,
    printf('%.1f%%', win_rate) AS win_rate_label
FROM (
    SELECT * FROM report_matches WHERE season IS NOT NULL
    UNION ALL
    SELECT * REPLACE ('Semua' AS season) FROM report_matches
)
GROUP BY club_id, season
