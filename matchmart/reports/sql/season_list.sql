SELECT club_id, season, row_number() OVER (PARTITION BY club_id ORDER BY season DESC)::INT AS seq
FROM report_matches
WHERE season IS NOT NULL
GROUP BY club_id, season
