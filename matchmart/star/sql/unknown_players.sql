SELECT
    club_id, player_id,
    first(player_name ORDER BY list_order) AS full_name,
    first(s.games.position ORDER BY list_order) AS position,
    count(DISTINCT match_id) AS matches
FROM own_listings
ANTI JOIN roster_entries USING (club_id, player_id)
GROUP BY club_id, player_id
