-- Every fetch of a match's statistics, once.
SELECT DISTINCT ON (ord)
    *,
    coalesce(len(stats), 0)::INT AS block_count,
    coalesce(list_sum([len(block.players) FOR block IN stats]), 0)::INT AS listing_count
FROM fixture_player_stats
