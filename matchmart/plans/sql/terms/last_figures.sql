-- Over all clubs and both teams, each player's last listing with figures in a match.
SELECT * FROM listings
WHERE player_id IS NOT NULL AND has_figures
QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY list_order DESC) = 1
