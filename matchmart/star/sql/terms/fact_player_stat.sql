SELECT
    club_id, match_id, player_id, team_id,
    s.games.minutes AS minutes_played,
    coalesce(s.goals.total, 0) AS goals,
    coalesce(s.goals.assists, 0) AS assists,
    coalesce(s.shots.total, 0) AS shots_total,
    coalesce(s.shots."on", 0) AS shots_on_target,
    coalesce(s.passes.total, 0) AS passes_total,
    try_cast(s.passes.accuracy AS DECIMAL(5, 2)) AS passes_accuracy,
    coalesce(s.tackles.total, 0) AS tackles,
    coalesce(s.cards.yellow, 0) AS yellow_cards,
    coalesce(s.cards.red, 0) AS red_cards,
    try_cast(try_cast(s.games.rating AS DECIMAL(18, 1)) AS DECIMAL(3, 1)) AS rating
FROM own_listings
WHERE has_figures AND NOT is_keeper
QUALIFY row_number() OVER (PARTITION BY club_id, match_id, player_id ORDER BY list_order DESC) = 1
