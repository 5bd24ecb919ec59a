SELECT club_id, player_id, full_name, position, run_id
FROM roster_entries
JOIN (SELECT club_id, max(run_id) AS run_id FROM roster_snapshots GROUP BY club_id)
    USING (club_id, run_id)
WHERE team_id = club_id AND player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY club_id, player_id ORDER BY ord, player_index) = 1
