SELECT
    club_id, match_id, full_date, competition, home_team,
    coalesce(home_goals::VARCHAR, '-') || ' - ' || coalesce(away_goals::VARCHAR, '-') AS score,
    away_team, result
FROM named_matches
WHERE season = '2024'
