SELECT club_id, full_name, 'total_saves' AS variable, total_saves AS value FROM keepers_by_name
UNION ALL
SELECT club_id, full_name, 'clean_sheets', clean_sheets FROM keepers_by_name
