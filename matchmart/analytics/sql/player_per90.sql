SELECT
    player_id, main_position,
    sum(s.games.minutes)::BIGINT AS minutes,
    90 * coalesce(sum(s.goals.total), 0) / minutes AS goals_per90,
    90 * coalesce(sum(s.goals.assists), 0) / minutes AS assists_per90,
    90 * coalesce(sum(s.shots.total), 0) / minutes AS shots_per90,
    90 * coalesce(sum(s.tackles.total), 0) / minutes AS tackles_per90,
    cume_dist() OVER (PARTITION BY main_position ORDER BY goals_per90) AS scoring_percentile
FROM appearances
LEFT JOIN (
    SELECT player_id, upper(s.games.position) AS main_position
    FROM appearances
    WHERE s.games.position IS NOT NULL
    GROUP BY player_id, main_position
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, main_position) = 1
) USING (player_id)
GROUP BY player_id, main_position
HAVING minutes >= 450
