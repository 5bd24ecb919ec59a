-- One row per staged record; v lists its typed values as text.
SELECT
    *,
    fits AND list_count(key) = len(key)
        AND count(*) OVER (PARTITION BY club_id, run_id, file_name, fits, key) > 1 AS repeated
FROM (
    SELECT
        ord, club_id, run_id, fetched_at, file_name, fits,
        list(typed ORDER BY place) AS v,
        list(typed ORDER BY place) FILTER (role = 'key') AS key,
        bool_or(role <> '' AND value IS NULL) AS unfilled
    FROM staged_fields
    GROUP BY ALL
)
