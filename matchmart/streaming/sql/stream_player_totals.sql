SELECT
    club_id, player_id,
    count(*) AS matches,
    coalesce(sum(minutes_played), 0)::BIGINT AS minutes,
    sum(goals)::BIGINT AS goals,
    sum(assists)::BIGINT AS assists,
    sum(yellow_cards)::BIGINT AS yellow_cards,
    sum(red_cards)::BIGINT AS red_cards
FROM fact_player_stat
GROUP BY club_id, player_id
