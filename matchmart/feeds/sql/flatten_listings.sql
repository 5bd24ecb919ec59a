SELECT
    ord, block_index, player_index, club_id, match_id AS fixture_id, team_id, player_id,
    player_name, s.games.position, s.games.minutes,
    CASE
        WHEN team_id IS DISTINCT FROM club_id THEN 'opponent'
        WHEN NOT has_figures THEN 'no_statistics'
        WHEN is_keeper THEN 'keeper'
        ELSE 'outfield'
    END AS route
FROM listings
