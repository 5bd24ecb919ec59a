SELECT
    league_id, season, week AS matchweek, team_id,
    count(*) FILTER (counts) AS played,
    sum(if(counts, earned, 0))::BIGINT AS points,
    sum(if(counts, scored::BIGINT - let_in, 0))::BIGINT AS goal_difference,
    rank() OVER (
        PARTITION BY league_id, season, week
        ORDER BY points DESC, goal_difference DESC, sum(if(counts, scored, 0)) DESC
    ) AS place
FROM (
    SELECT *, matchweek <= week AS counts
    FROM team_games
    JOIN (SELECT DISTINCT league_id, season, matchweek AS week FROM team_games)
        USING (league_id, season)
)
WHERE counts IS NOT NULL
GROUP BY league_id, season, week, team_id
