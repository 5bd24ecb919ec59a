SELECT
    club_id, v[1]::BIGINT AS match_id, v[2]::BIGINT AS player_id, stat_id, v[3]::BIGINT AS team_id,
    v[4]::INT AS minutes_played, v[5]::INT AS goals, v[6]::INT AS assists,
    v[7]::INT AS shots_total, v[8]::INT AS shots_on_target, v[9]::INT AS passes_total,
    v[10]::DECIMAL(5, 2) AS passes_accuracy, v[11]::INT AS tackles, v[12]::INT AS yellow_cards,
    v[13]::INT AS red_cards, v[14]::DECIMAL(3, 1) AS rating
FROM loaded_records
JOIN stat_ids USING (club_id, file_name, key)
WHERE file_name = 'fact_player_stat.csv'
