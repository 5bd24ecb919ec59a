SELECT
    team_id AS team_a, opponent_id AS team_b,
    count(*) AS games,
    count(*) FILTER (earned = 3) AS wins_a,
    count(*) FILTER (earned = 1) AS draws,
    count(*) FILTER (earned = 0) AS wins_b,
    sum(scored)::BIGINT AS goals_a,
    sum(let_in)::BIGINT AS goals_b,
    last(match_id ORDER BY full_date, match_id) AS last_match_id,
    max(full_date) AS last_date
FROM team_games
WHERE full_date IS NOT NULL AND team_id < opponent_id
GROUP BY team_id, opponent_id
