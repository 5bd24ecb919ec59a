SELECT
    match_id, club_id,
    first(club_id) OVER newest AS newest_club_id,
    left(kickoff, 10) IS DISTINCT FROM left(first(kickoff) OVER newest, 10) AS date_differs,
    home_goals IS DISTINCT FROM first(home_goals) OVER newest
        OR away_goals IS DISTINCT FROM first(away_goals) OVER newest AS score_differs
FROM matches
WINDOW newest AS (PARTITION BY match_id ORDER BY ord DESC)
QUALIFY date_differs OR score_differs
