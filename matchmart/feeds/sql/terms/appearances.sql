SELECT * FROM match_listings
WHERE team_id IS NOT NULL AND player_id IS NOT NULL AND s.games.minutes > 0
QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY list_order) = 1
