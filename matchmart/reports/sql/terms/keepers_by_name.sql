SELECT
    club_id, full_name,
    count(DISTINCT match_id) AS matches_played,
    sum(saves)::BIGINT AS total_saves,
    sum(goals_conceded)::BIGINT AS goals_conceded,
    count(*) FILTER (clean_sheet) AS clean_sheets
FROM fact_gk_stat
JOIN dim_player USING (club_id, player_id)
GROUP BY club_id, full_name
