SELECT
    ord, item_index, club_id, run_id, endpoint,
    try_cast(item ->> if(endpoint = 'fixtures', '$.fixture.id', '$.team.id') AS BIGINT) AS item_id,
    if(json_type(item, '$.players') = 'ARRAY', json_array_length(item, '$.players'), NULL)::INT
        AS players,
    item::VARCHAR AS item
FROM (
    SELECT
        ord, club_id, run_id, endpoint,
        unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INT AS item_index
    FROM exchanges
)
