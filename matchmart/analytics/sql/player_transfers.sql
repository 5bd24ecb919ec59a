SELECT
    player_id, match_id,
    lag(team_id) OVER career AS from_team_id,
    team_id AS to_team_id,
    lag(full_date) OVER career AS last_date,
    full_date AS first_date
FROM appearances
JOIN games USING (match_id)
WHERE full_date IS NOT NULL
WINDOW career AS (PARTITION BY player_id ORDER BY full_date, match_id)
QUALIFY from_team_id <> to_team_id
