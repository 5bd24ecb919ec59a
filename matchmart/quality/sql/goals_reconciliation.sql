SELECT
    match_id, team_id, scored AS goals_for, let_in AS goals_against,
    coalesce(sum(s.goals.total), 0)::BIGINT AS player_goals,
    coalesce(sum(s.goals.conceded), 0)::BIGINT AS keeper_conceded
FROM team_games
JOIN match_listings USING (match_id, team_id)
WHERE has_figures
GROUP BY match_id, team_id, scored, let_in
HAVING player_goals <> scored OR keeper_conceded <> let_in
