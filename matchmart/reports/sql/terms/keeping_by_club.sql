SELECT
    club_id,
    sum(clean_sheets)::BIGINT AS clean_sheets,
    coalesce(sum(total_saves), 0)::BIGINT AS saves,
    coalesce(sum(goals_conceded), 0)::BIGINT AS goals_conceded
FROM keepers_by_name
GROUP BY club_id
