SELECT club_id, id AS venue_id, name AS venue_name, city, capacity
FROM (
    SELECT club_id, run_id, (0, ord) AS turn, venue.id, venue.name, venue.city, venue.capacity
    FROM profiles
    UNION ALL
    SELECT club_id, run_id, (1, ord), venue.id, venue.name, venue.city, NULL FROM fixture_rows
)
WHERE id <> 0
QUALIFY row_number() OVER (PARTITION BY club_id, id ORDER BY run_id DESC, turn) = 1
