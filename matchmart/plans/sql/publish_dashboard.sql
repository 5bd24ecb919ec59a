SELECT
    club_id,
    count(*) AS matches,
    count(result) AS played,
    count(*) FILTER (result = 'W') AS wins,
    count(*) FILTER (result = 'D') AS draws,
    count(*) FILTER (result = 'L') AS losses,
    sum(if(result IS NULL, 0, goals_for))::BIGINT AS goals_for,
    sum(if(result IS NULL, 0, goals_against))::BIGINT AS goals_against,
    coalesce(any_value(clean_sheets), 0) AS clean_sheets,
    coalesce(any_value(saves), 0) AS saves,
    coalesce(any_value(goals_conceded), 0) AS goals_conceded
FROM report_matches
LEFT JOIN keeping_by_club USING (club_id)
GROUP BY club_id
