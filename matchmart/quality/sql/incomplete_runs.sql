SELECT
    club_id, run_id,
    bool_or(feed = 'team') AS has_team_info,
    bool_or(feed = 'squad') AS has_squads,
    bool_or(feed = 'fixture') AS has_fixtures,
    bool_or(feed = 'statistics') AS has_fixture_player_stats
FROM (
    SELECT club_id, run_id, 'team' AS feed FROM team_info
    UNION SELECT club_id, run_id, 'squad' FROM squads
    UNION SELECT club_id, run_id, 'fixture' FROM fixtures
    UNION SELECT club_id, run_id, 'statistics' FROM fixture_player_stats
)
GROUP BY club_id, run_id
HAVING count(*) FILTER (feed <> 'statistics') < 3
