-- Every listed player of every fetch; s holds the figures.
SELECT
    * EXCLUDE (listing),
    (ord, block_index, player_index) AS list_order,
    listing.player.id AS player_id,
    listing.player.name AS player_name,
    coalesce(len(listing.statistics), 0) > 0 AS has_figures,
    listing.statistics[1] AS s,
    coalesce(listing.statistics[1].games.position IN ('G', 'g'), false) AS is_keeper
FROM (
    SELECT
        * EXCLUDE (block),
        block.team.id AS team_id,
        unnest(block.players) AS listing,
        (generate_subscripts(block.players, 1) - 1)::INT AS player_index
    FROM (
        SELECT
            ord, run_id, club_id, fixture_id AS match_id,
            unnest(stats) AS block,
            (generate_subscripts(stats, 1) - 1)::INT AS block_index
        FROM statistics_rows
    )
)
