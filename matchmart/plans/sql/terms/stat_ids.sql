-- A club's statistics rows are numbered in the order of the runs that first brought them.
SELECT
    club_id, file_name, key,
    row_number() OVER (
        PARTITION BY club_id, file_name ORDER BY min(run_id), key[1]::BIGINT, key[2]::BIGINT
    ) AS stat_id
FROM (
    SELECT * FROM staged_records
    WHERE len(key) = 2
    QUALIFY bool_and(fits AND NOT unfilled AND NOT repeated)
        OVER (PARTITION BY club_id, run_id, file_name)
)
GROUP BY club_id, file_name, key
