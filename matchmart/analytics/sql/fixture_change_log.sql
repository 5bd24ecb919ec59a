SELECT
    ord, field, club_id, match_id, fetched_at,
    lag(new_value) OVER fetches AS old_value,
    new_value
FROM (
    SELECT
        *,
        unnest(['kickoff', 'status', 'home_goals', 'away_goals']) AS field,
        unnest([kickoff, status, home_goals::VARCHAR, away_goals::VARCHAR]) AS new_value
    FROM fixture_rows
    WHERE match_id IS NOT NULL
)
WINDOW fetches AS (PARTITION BY club_id, match_id, field ORDER BY ord)
QUALIFY row_number() OVER fetches > 1 AND old_value IS DISTINCT FROM new_value
