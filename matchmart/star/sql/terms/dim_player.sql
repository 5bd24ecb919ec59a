SELECT club_id, player_id, team_id, full_name, position
FROM (
    SELECT
        club_id, run_id, (0, ord, 0, player_index) AS turn, player_id, team_id, full_name, position
    FROM roster_entries
    UNION ALL
    SELECT
        club_id, run_id, (1, ord, block_index, player_index), player_id, team_id, player_name,
        s.games.position
    FROM own_listings
)
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY club_id, player_id ORDER BY run_id DESC, turn) = 1
