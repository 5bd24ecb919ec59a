SELECT club_id, v[1]::BIGINT AS venue_id, v[2] AS venue_name, v[3] AS city, v[4]::INT AS capacity
FROM loaded_records
WHERE file_name = 'dim_venue.csv'
