SELECT
    club_id, v[1]::DATE AS full_date, replace(v[1], '-', '')::BIGINT AS date_id, v[2] AS season,
    v[3]::INT AS matchweek, v[4] AS day_of_week, v[5]::INT AS month, v[6]::INT AS year
FROM loaded_records
WHERE file_name = 'dim_date.csv'
