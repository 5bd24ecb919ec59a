SELECT m.*, h.team_name AS home_team, a.team_name AS away_team
FROM report_matches AS m
JOIN dim_team AS h ON h.club_id = m.club_id AND h.team_id = home_team_id
JOIN dim_team AS a ON a.club_id = m.club_id AND a.team_id = away_team_id
