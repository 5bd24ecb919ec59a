SELECT club_id, full_date, season::VARCHAR AS season, matchweek
FROM fixture_rows
WHERE full_date IS NOT NULL
QUALIFY ord = min(ord) OVER (PARTITION BY club_id, full_date)
