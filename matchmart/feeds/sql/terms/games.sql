-- The newest row of any club for each match, if it is a finished contest between two teams.
SELECT * FROM fixture_rows
WHERE match_id IS NOT NULL
QUALIFY ord = max(ord) OVER (PARTITION BY match_id)
    AND status = 'FT' AND result IS NOT NULL AND home_team_id <> away_team_id
