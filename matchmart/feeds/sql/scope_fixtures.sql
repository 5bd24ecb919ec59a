SELECT
    club_id, match_id, side,
    if(side = 'home', away_team_id, home_team_id) AS opponent_id,
    kickoff, status, round_label
FROM matches
WHERE league_id = 39 AND season = 2024 AND (home_team_id = club_id OR away_team_id = club_id)
