SELECT
    f.club_id, f.match_id, f.player_id, role, p.full_name, m.full_date, d.season, m.competition,
    m.side, t.team_name AS opponent, v.venue_name, m.result,
    minutes_played, goals, assists, rating, saves, goals_conceded, clean_sheet
FROM (
    SELECT *, 'outfield' AS role FROM fact_player_stat
    UNION ALL BY NAME
    SELECT *, 'keeper' AS role FROM fact_gk_stat
) AS f
LEFT JOIN dim_player AS p ON p.club_id = f.club_id AND p.player_id = f.player_id
LEFT JOIN matches AS m ON m.club_id = f.club_id AND m.match_id = f.match_id
LEFT JOIN dim_date AS d ON d.club_id = f.club_id AND d.full_date = m.full_date
LEFT JOIN dim_venue AS v ON v.club_id = f.club_id AND v.venue_id = m.venue.id
LEFT JOIN dim_team AS t
    ON t.club_id = f.club_id AND t.team_id = if(m.side = 'home', m.away_team_id, m.home_team_id)
