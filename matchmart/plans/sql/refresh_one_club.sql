WITH kept AS (
    SELECT
        match_id, full_date, goals_for, goals_against, result,
        status IS NOT DISTINCT FROM 'FT'
            AND row_number() OVER (PARTITION BY status ORDER BY kickoff DESC, ord) <= 10 AS recent
    FROM matches
    WHERE club_id = 49 AND 49 IN (home_team_id, away_team_id) AND league_id = 39 AND season = 2024
        AND full_date IS NOT NULL
),
listed AS (
    SELECT * FROM own_listings
    WHERE has_figures AND ord IN (
        SELECT max(ord) FROM fixture_player_stats WHERE club_id = 49 GROUP BY fixture_id
    )
)
SELECT
    kept.*,
    count(DISTINCT player_id) FILTER (NOT is_keeper) AS player_rows,
    count(DISTINCT player_id) FILTER (is_keeper) AS keeper_rows
FROM kept
LEFT JOIN listed ON recent AND listed.match_id = kept.match_id
GROUP BY ALL
