-- The listings of each match's newest non-empty fetch.
SELECT * FROM listings
WHERE ord IN (SELECT max(ord) FROM statistics_rows WHERE block_count > 0 GROUP BY fixture_id)
