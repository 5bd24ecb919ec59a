-- Per key, the record that a load of its table alone leaves behind.
SELECT *, first(fetched_at) OVER (same_key ORDER BY run_id) AS created_at
FROM (
    SELECT * FROM staged_records
    QUALIFY bool_and(fits AND NOT unfilled AND NOT repeated)
        OVER (PARTITION BY club_id, run_id, file_name)
)
WINDOW same_key AS (PARTITION BY club_id, file_name, key)
QUALIFY run_id = if(
    file_name = 'dim_date.csv', min(run_id) OVER same_key, max(run_id) OVER same_key
)
