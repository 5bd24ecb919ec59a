SELECT DISTINCT ON (club_id)
    club_id, run_id,
    team.name AS team_name,
    team.founded AS founded_year,
    nullif(venue.id, 0) AS venue_id,
    if(venue_id IS NULL, NULL, venue.name) AS venue_name,
    if(venue_id IS NULL, NULL, venue.city) AS city,
    if(venue_id IS NULL, NULL, venue.capacity) AS capacity
FROM team_info
WHERE team.id = club_id
ORDER BY ord DESC
