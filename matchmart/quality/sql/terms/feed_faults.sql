-- One row per place in a feed row that breaks a rule.
SELECT * FROM (
    SELECT 'team_info' AS feed, ord, club_id, run_id, unnest([
        if(team.id IS NULL, 'team_id', NULL), if(team.name IS NULL, 'team_name', NULL)
    ]) AS rule
    FROM (SELECT DISTINCT * FROM team_info)
    UNION ALL
    SELECT DISTINCT 'squads', ord, club_id, run_id, 'team_id' FROM squads WHERE team.id IS NULL
    UNION ALL
    SELECT 'squads', ord, club_id, run_id, unnest([
        if(player_id IS NULL, 'player_id', NULL), if(full_name IS NULL, 'player_name', NULL)
    ])
    FROM roster_entries
    UNION ALL
    SELECT 'fixtures', ord, club_id, run_id, unnest([
        if(home.id IS NULL, 'team_id', NULL), if(home.name IS NULL, 'team_name', NULL),
        if(away.id IS NULL, 'team_id', NULL), if(away.name IS NULL, 'team_name', NULL),
        if(match_id IS NULL, 'fixture_id', NULL), if(full_date IS NULL, 'date', NULL)
    ])
    FROM fixture_rows
    UNION ALL
    SELECT 'fixture_player_stats', ord, club_id, run_id,
        unnest([if(block.team.id IS NULL, 'team_id', NULL) FOR block IN stats])
    FROM statistics_rows
    UNION ALL
    SELECT 'fixture_player_stats', ord, club_id, run_id, unnest([
        if(player_id IS NULL, 'player_id', NULL), if(player_name IS NULL, 'player_name', NULL)
    ])
    FROM listings
)
WHERE rule IS NOT NULL
