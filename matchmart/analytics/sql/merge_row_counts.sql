WITH compared AS (
    SELECT ord, state, lag(state) OVER (PARTITION BY club_id, match_id ORDER BY run_id) AS stored
    FROM (
        SELECT
            *,
            json_array(
                left(kickoff, 10), venue.id, home_team_id, away_team_id, competition,
                home_goals, away_goals
            )::VARCHAR AS state
        FROM fixture_rows
        WHERE match_id IS NOT NULL
        QUALIFY ord = max(ord) OVER (PARTITION BY club_id, run_id, match_id)
    )
)
SELECT
    club_id, run_id,
    count(*) AS rows_read,
    count(*) - count(state) AS skipped,
    count(state) - count(stored) AS inserted,
    count(*) FILTER (state <> stored) AS changed,
    count(*) FILTER (state = stored) AS unchanged
FROM fixture_rows
LEFT JOIN compared USING (ord)
GROUP BY club_id, run_id
