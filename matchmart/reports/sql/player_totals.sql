SELECT
    *,
    row_number() OVER (
        PARTITION BY club_id ORDER BY goals DESC, assists DESC, full_name, position
    ) AS seq
FROM outfield_by_name
