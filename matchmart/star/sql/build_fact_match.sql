SELECT
    club_id, match_id, full_date, venue.id AS venue_id, home_team_id, away_team_id, competition,
    home_goals, away_goals, result, NULL::DECIMAL(5, 2) AS possession_pct, status
FROM matches
