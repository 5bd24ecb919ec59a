SELECT DISTINCT
    ord,
    if(problem = 'fields', '*', column_name) AS column_name,
    club_id, run_id, file_name, problem,
    if(problem = 'fields', NULL, value) AS value
FROM staged_fields
WHERE problem IS NOT NULL
