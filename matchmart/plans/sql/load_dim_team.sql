SELECT
    club_id, v[1]::BIGINT AS team_id, v[2] AS team_name, v[3] AS league,
    v[4]::INT AS founded_year, v[5] AS logo_url
FROM loaded_records
WHERE file_name = 'dim_team.csv'
