SELECT
    club_id, full_name, position,
    count(DISTINCT match_id) AS matches_played,
    sum(minutes_played)::BIGINT AS minutes,
    sum(goals)::BIGINT AS goals,
    sum(assists)::BIGINT AS assists,
    sum(shots_total)::BIGINT AS shots,
    sum(yellow_cards)::BIGINT AS yellow_cards,
    sum(red_cards)::BIGINT AS red_cards,
    -- The mean in hundredths, rounded half up in integer arithmetic.
    (sign(sum(rating)) * ((200 * abs(sum(rating)) + count(rating))::BIGINT // (2 * count(rating)))
        * 0.01)::DECIMAL(4, 2) AS avg_rating
FROM fact_player_stat
JOIN dim_player USING (club_id, player_id)
GROUP BY club_id, full_name, position
