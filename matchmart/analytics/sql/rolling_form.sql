SELECT
    team_id, match_id,
    coalesce(string_agg(['L', 'D', '', 'W'][earned + 1], '') OVER five, '') AS form,
    coalesce(sum(earned) OVER five, 0)::BIGINT AS points,
    coalesce(sum(scored) OVER five, 0)::BIGINT AS goals_for,
    coalesce(sum(let_in) OVER five, 0)::BIGINT AS goals_against,
    (full_date - max(full_date) OVER five)::INT AS rest_days
FROM team_games
WHERE full_date IS NOT NULL
WINDOW five AS (
    PARTITION BY team_id ORDER BY full_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
