-- The matches that have a date and two teams, under the season of their date.
SELECT m.* REPLACE (d.season AS season)
FROM matches AS m
JOIN dim_date AS d USING (club_id, full_date)
WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
