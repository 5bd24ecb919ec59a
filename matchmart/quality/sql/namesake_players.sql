SELECT
    club_id, full_name,
    count(*) AS players,
    count(DISTINCT position) AS positions,
    list(player_id ORDER BY player_id) AS player_ids
FROM (
    SELECT * FROM roster_entries
    QUALIFY row_number() OVER (
        PARTITION BY club_id, player_id ORDER BY run_id DESC, ord, player_index
    ) = 1
)
WHERE player_id IS NOT NULL AND full_name IS NOT NULL
GROUP BY club_id, full_name
HAVING count(*) >= 2
