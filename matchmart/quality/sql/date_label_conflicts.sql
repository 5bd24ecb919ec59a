SELECT
    club_id, match_id, full_date,
    m.season AS match_season, d.season::INT AS date_season,
    m.matchweek AS match_week, d.matchweek AS date_week
FROM matches AS m
JOIN dim_date AS d USING (club_id, full_date)
WHERE match_season IS DISTINCT FROM date_season OR match_week IS DISTINCT FROM date_week
