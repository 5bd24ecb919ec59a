SELECT
    club_id, v[1]::BIGINT AS player_id, v[2]::BIGINT AS team_id, v[3] AS full_name,
    v[4] AS position, v[5] AS nationality, v[6]::DATE AS birth_date, v[7]::INT AS height_cm,
    v[8]::INT AS weight_kg
FROM loaded_records
WHERE file_name = 'dim_player.csv'
