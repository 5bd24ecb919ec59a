SELECT
    *,
    row_number() OVER (
        PARTITION BY club_id ORDER BY clean_sheets DESC, total_saves DESC NULLS FIRST, full_name
    ) AS seq
FROM keepers_by_name
