WITH states AS (
    SELECT * FROM roster_entries
    JOIN (
        SELECT *, lead(run_id) OVER (PARTITION BY club_id ORDER BY run_id) AS next_run_id
        FROM roster_snapshots
    ) USING (club_id, run_id)
    WHERE team_id = club_id AND player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY club_id, run_id, player_id ORDER BY ord, player_index
    ) = 1
),
marked AS (
    SELECT
        *,
        lag(next_run_id) OVER stay IS DISTINCT FROM run_id
            OR lag(full_name) OVER stay IS DISTINCT FROM full_name
            OR lag(position) OVER stay IS DISTINCT FROM position AS begins
    FROM states
    WINDOW stay AS (PARTITION BY club_id, player_id ORDER BY run_id)
)
SELECT
    club_id, player_id, from_run_id,
    last(next_run_id ORDER BY run_id) AS to_run_id,
    full_name, position,
    count(*) AS snapshots
FROM (
    SELECT
        *,
        max(if(begins, run_id, NULL)) OVER (PARTITION BY club_id, player_id ORDER BY run_id)
            AS from_run_id
    FROM marked
)
GROUP BY club_id, player_id, from_run_id, full_name, position
