-- Each game from the side of either team.
SELECT
    match_id, full_date, league_id, season, matchweek,
    if(at_home, home_team_id, away_team_id) AS team_id,
    if(at_home, away_team_id, home_team_id) AS opponent_id,
    if(at_home, home_goals, away_goals) AS scored,
    if(at_home, away_goals, home_goals) AS let_in,
    CASE WHEN scored > let_in THEN 3 WHEN scored = let_in THEN 1 ELSE 0 END AS earned
FROM games, (VALUES (true), (false)) AS sides (at_home)
