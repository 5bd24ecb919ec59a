SELECT * FROM team_info QUALIFY row_number() OVER (PARTITION BY club_id, run_id ORDER BY ord) = 1
