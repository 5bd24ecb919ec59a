SELECT
    m.club_id, m.match_id,
    row_number() OVER (PARTITION BY m.club_id ORDER BY kickoff DESC NULLS LAST, m.ord)::INT
        AS recency,
    kickoff,
    landed.ord IS NOT NULL AS fetched,
    coalesce(block_count, 0) AS blocks,
    coalesce(listing_count, 0) AS listings
FROM matches AS m
LEFT JOIN (
    SELECT * FROM statistics_rows QUALIFY ord = max(ord) OVER (PARTITION BY club_id, fixture_id)
) AS landed ON landed.club_id = m.club_id AND fixture_id = match_id
WHERE status = 'FT'
QUALIFY recency <= 10
