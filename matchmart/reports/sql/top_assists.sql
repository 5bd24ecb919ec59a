SELECT
    club_id,
    row_number() OVER (
        PARTITION BY club_id ORDER BY assists DESC, goals DESC, full_name, position
    )::INT AS seq,
    full_name, position, goals, assists
FROM outfield_by_name
QUALIFY seq <= 10
