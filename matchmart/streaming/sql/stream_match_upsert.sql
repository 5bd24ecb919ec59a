SELECT
    club_id, match_id, kickoff, status, home_goals, away_goals, result,
    min(fetched_at) OVER fetches AS first_fetched_at
FROM fixture_rows
WHERE match_id IS NOT NULL
WINDOW fetches AS (PARTITION BY club_id, match_id)
QUALIFY ord = max(ord) OVER fetches
