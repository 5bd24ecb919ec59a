WITH played AS (
    SELECT team_id, season, match_id, earned, player_id
    FROM team_games
    JOIN appearances USING (match_id, team_id)
)
SELECT
    team_id, season, player_id,
    count(*) AS games_with,
    sum(earned)::BIGINT AS points_with,
    any_value(all_games) - games_with AS games_without,
    any_value(all_points) - points_with AS points_without
FROM played
JOIN (
    SELECT team_id, season, count(*) AS all_games, sum(earned)::BIGINT AS all_points
    FROM (SELECT DISTINCT * EXCLUDE (player_id) FROM played)
    GROUP BY team_id, season
) USING (team_id, season)
GROUP BY team_id, season, player_id
