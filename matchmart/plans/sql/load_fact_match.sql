SELECT
    club_id,
    v[1]::BIGINT AS match_id,
    (
        SELECT d.v[1] FROM loaded_records AS d
        WHERE d.file_name = 'dim_date.csv' AND d.club_id = m.club_id AND d.v[1] = m.v[2]
            AND d.run_id <= m.run_id
    )::DATE AS match_date,
    v[3]::BIGINT AS venue_id, v[4]::BIGINT AS home_team_id, v[5]::BIGINT AS away_team_id,
    v[6] AS competition, v[7]::INT AS home_goals, v[8]::INT AS away_goals, v[9] AS result,
    v[10]::DECIMAL(5, 2) AS possession_pct, created_at
FROM loaded_records AS m
WHERE file_name = 'fact_match.csv'
