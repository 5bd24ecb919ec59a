SELECT
    s.ord AS stats_ord, f.ord AS fixture_ord, s.club_id, match_id, kickoff, home_goals, away_goals,
    listing_count AS listings
FROM statistics_rows AS s
JOIN fixture_rows AS f ON f.club_id = s.club_id AND f.run_id = s.run_id AND match_id = fixture_id
WHERE status = 'FT'
