-- Each club's newest row for each match.
SELECT * FROM fixture_rows
WHERE match_id IS NOT NULL
QUALIFY ord = max(ord) OVER (PARTITION BY club_id, match_id)
