SELECT
    club_id, v[1]::BIGINT AS match_id, v[2]::BIGINT AS player_id, stat_id,
    v[3]::INT AS minutes_played, v[4]::INT AS saves, v[5]::INT AS goals_conceded,
    v[6]::BOOLEAN AS clean_sheet
FROM loaded_records
JOIN stat_ids USING (club_id, file_name, key)
WHERE file_name = 'fact_gk_stat.csv'
