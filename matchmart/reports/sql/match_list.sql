SELECT
    club_id, match_id,
    row_number() OVER (PARTITION BY club_id ORDER BY full_date DESC, match_id) AS seq,
    full_date, season, competition, home_team, away_team, home_goals, away_goals, result
FROM named_matches
