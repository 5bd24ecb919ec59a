-- One row per staged record and declared field: its text, its typed value as text, and any problem.
SELECT *, bool_and(problem IS NULL) OVER (PARTITION BY ord) AS fits
FROM (
    SELECT
        * EXCLUDE (texts),
        nullif(
            if(texts[place] LIKE '"%"', replace(texts[place][2:-2], '""', '"'), texts[place]), ''
        ) AS value,
        CASE
            WHEN type IN ('id', 'int') THEN regexp_full_match(value, '\s*[+-]?\d+(\.0*)?\s*')
            WHEN type IN ('percentage', 'rating')
                THEN regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        END AS is_number,
        CASE
            WHEN NOT is_number THEN NULL
            WHEN type = 'id' THEN try_cast(value AS BIGINT)::VARCHAR
            WHEN type = 'int' THEN try_cast(value AS INT)::VARCHAR
            WHEN type = 'percentage'
                THEN try_cast(try_cast(value AS DECIMAL(18, 2)) AS DECIMAL(5, 2))::VARCHAR
            WHEN type = 'rating'
                THEN try_cast(try_cast(value AS DECIMAL(18, 1)) AS DECIMAL(3, 1))::VARCHAR
            WHEN type = 'date' THEN if(try_cast(value AS DATE)::VARCHAR = value, value, NULL)
            WHEN type = 'boolean' THEN if(lower(value) IN ('true', 'false'), lower(value), NULL)
            ELSE value
        END AS typed,
        CASE
            WHEN len(texts) <> field_count THEN 'fields'
            WHEN length(value) > try_cast(replace(type, 'text', '') AS INT) THEN 'length'
            WHEN value IS NOT NULL AND typed IS NULL THEN if(is_number, 'range', 'format')
        END AS problem
    FROM (
        SELECT
            * EXCLUDE (csv_line),
            regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS texts
        FROM staged_csv
    )
    JOIN declared_fields USING (file_name)
)
