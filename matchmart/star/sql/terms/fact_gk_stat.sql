SELECT
    club_id, match_id, player_id,
    s.games.minutes AS minutes_played,
    s.goals.saves,
    s.goals.conceded AS goals_conceded,
    coalesce(minutes_played > 0, false) AND coalesce(goals_conceded = 0, true) AS clean_sheet
FROM own_listings
WHERE is_keeper
QUALIFY row_number() OVER (PARTITION BY club_id, match_id, player_id ORDER BY list_order DESC) = 1
