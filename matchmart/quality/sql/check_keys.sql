SELECT ord, column_name, club_id, run_id, file_name, 'required' AS problem
FROM staged_fields
WHERE fits AND role <> '' AND value IS NULL
UNION ALL
SELECT ord, '*', club_id, run_id, file_name, 'duplicate' FROM staged_records WHERE repeated
