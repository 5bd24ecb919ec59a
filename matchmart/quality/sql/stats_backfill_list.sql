SELECT
    club_id, match_id, kickoff,
    if(
        (club_id, match_id) IN (SELECT (club_id, fixture_id) FROM fixture_player_stats),
        'empty', 'never_fetched'
    ) AS reason,
    (row_number() OVER (PARTITION BY club_id ORDER BY kickoff DESC NULLS LAST, match_id) + 9) // 10
        AS batch
FROM matches
ANTI JOIN (SELECT club_id, match_id FROM listings WHERE team_id = club_id) USING (club_id, match_id)
WHERE status = 'FT'
