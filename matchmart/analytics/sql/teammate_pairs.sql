SELECT
    team_id, a.player_id AS player_a, b.player_id AS player_b,
    count(*) AS matches,
    (coalesce(sum(a.s.goals.total), 0) + coalesce(sum(b.s.goals.total), 0))::BIGINT AS goals,
    (coalesce(sum(a.s.goals.assists), 0) + coalesce(sum(b.s.goals.assists), 0))::BIGINT AS assists
FROM appearances AS a
JOIN appearances AS b USING (match_id, team_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
HAVING count(*) >= 5
