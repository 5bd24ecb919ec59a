WITH judged AS (
    SELECT
        *,
        unnest(['winning', 'unbeaten', 'losing', 'clean_sheet']) AS kind,
        unnest([earned = 3, earned > 0, earned = 0, let_in = 0]) AS holds
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY team_id ORDER BY full_date, match_id) AS seq,
            count(*) OVER (PARTITION BY team_id) AS last_seq
        FROM team_games
        WHERE full_date IS NOT NULL
    )
)
SELECT
    team_id, kind,
    count(*) AS games,
    arg_min(match_id, seq) AS first_match_id,
    arg_max(match_id, seq) AS last_match_id,
    bool_or(seq = last_seq) AS ongoing
FROM (
    SELECT *, seq - row_number() OVER (PARTITION BY team_id, kind ORDER BY seq) AS streak
    FROM judged
    WHERE holds
)
GROUP BY team_id, kind, streak
QUALIFY row_number() OVER (PARTITION BY team_id, kind ORDER BY count(*) DESC, min(seq)) = 1
