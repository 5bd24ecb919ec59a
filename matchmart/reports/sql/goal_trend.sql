SELECT
    club_id, match_id, variable,
    row_number() OVER (PARTITION BY club_id, variable ORDER BY full_date, match_id) AS seq,
    full_date,
    if(variable = 'goals_for', goals_for, goals_against) AS value
FROM report_matches, (VALUES ('goals_for'), ('goals_against')) AS series (variable)
WHERE result IS NOT NULL
