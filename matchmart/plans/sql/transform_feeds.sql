WITH members AS (
    SELECT club_id, run_id, 'team' AS kind, team.id AS id FROM profiles
    UNION SELECT club_id, run_id, 'team', unnest([home_team_id, away_team_id]) FROM fixture_rows
    UNION SELECT club_id, run_id, 'venue', venue.id FROM profiles WHERE venue.id <> 0
    UNION SELECT club_id, run_id, 'venue', venue.id FROM fixture_rows WHERE venue.id <> 0
    UNION SELECT club_id, run_id, 'date', full_date - DATE '1970-01-01' FROM fixture_rows
    UNION SELECT club_id, run_id, 'player', player_id FROM roster_entries
    UNION SELECT club_id, run_id, 'player', player_id FROM own_listings
    UNION ALL SELECT club_id, run_id, 'match', NULL FROM fixture_rows
    UNION ALL
    SELECT club_id, run_id, if(is_keeper, 'keeper', 'outfield'), NULL
    FROM own_listings
    WHERE has_figures
    UNION ALL SELECT club_id, run_id, NULL, NULL FROM squads
    UNION ALL SELECT club_id, run_id, NULL, NULL FROM fixture_player_stats
),
refused AS (
    SELECT DISTINCT club_id, run_id, true AS is_refused
    FROM feed_faults
    WHERE rule NOT LIKE '%name' AND (feed <> 'team_info' OR ord IN (SELECT ord FROM profiles))
)
SELECT
    club_id, run_id, staged,
    count(*) FILTER (staged AND kind = 'team') AS teams,
    count(*) FILTER (staged AND kind = 'venue') AS venues,
    count(*) FILTER (staged AND kind = 'date') AS dates,
    count(*) FILTER (staged AND kind = 'player') AS players,
    count(*) FILTER (staged AND kind = 'match') AS matches,
    count(*) FILTER (staged AND kind = 'outfield') AS player_stats,
    count(*) FILTER (staged AND kind = 'keeper') AS keeper_stats
FROM (SELECT *, is_refused IS NULL AS staged FROM members LEFT JOIN refused USING (club_id, run_id))
GROUP BY club_id, run_id, staged
