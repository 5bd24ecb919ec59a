SELECT
    club_id, match_id, player_id,
    max(ord) FILTER (is_keeper) AS keeper_ord,
    max(ord) FILTER (NOT is_keeper) AS outfield_ord,
    last(if(is_keeper, 'keeper', 'outfield') ORDER BY list_order) AS latest
FROM own_listings
WHERE has_figures
GROUP BY club_id, match_id, player_id
HAVING count(DISTINCT is_keeper) = 2
