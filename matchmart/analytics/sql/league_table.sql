SELECT
    league_id, season, team_id,
    count(*) AS played,
    count(*) FILTER (earned = 3) AS wins,
    count(*) FILTER (earned = 1) AS draws,
    count(*) FILTER (earned = 0) AS losses,
    sum(scored)::BIGINT AS goals_for,
    sum(let_in)::BIGINT AS goals_against,
    sum(earned)::BIGINT AS points,
    rank() OVER (
        PARTITION BY league_id, season
        ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
    ) AS place
FROM team_games
WHERE league_id IS NOT NULL AND season IS NOT NULL
GROUP BY league_id, season, team_id
