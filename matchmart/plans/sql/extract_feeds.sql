WITH answers AS (
    SELECT * REPLACE (if(endpoint = 'fixtures/players', fixture_id, NULL) AS fixture_id)
    FROM exchanges
    QUALIFY ord = max(ord) OVER (
        PARTITION BY club_id, run_id, endpoint, if(endpoint = 'fixtures/players', fixture_id, NULL)
    )
),
needed AS (
    SELECT club_id, run_id, unnest(['teams', 'players/squads', 'fixtures']) AS endpoint,
        NULL::BIGINT AS fixture_id
    FROM (SELECT DISTINCT club_id, run_id FROM answers)
    UNION ALL
    SELECT club_id, run_id, 'fixtures/players', (item ->> '$.fixture.id')::BIGINT
    FROM (
        SELECT club_id, run_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM answers
        WHERE endpoint = 'fixtures'
    )
    WHERE (item ->> '$.fixture.id') IS NOT NULL AND (item ->> '$.fixture.status.short') = 'FT'
    QUALIFY row_number() OVER (
        PARTITION BY club_id, run_id ORDER BY item ->> '$.fixture.date' DESC NULLS LAST, place
    ) <= 10
),
outcomes AS (
    SELECT
        n.*,
        bool_and(coalesce(good, false)) OVER (PARTITION BY n.club_id, n.run_id) AS landed,
        if(landed, len(items), 0) AS written
    FROM needed AS n
    LEFT JOIN answers AS a
        ON a.club_id = n.club_id AND a.run_id = n.run_id AND a.endpoint = n.endpoint
            AND a.fixture_id IS NOT DISTINCT FROM n.fixture_id
)
SELECT
    club_id, run_id, landed,
    sum(if(endpoint = 'teams', written, 0))::BIGINT AS team_items,
    sum(if(endpoint = 'players/squads', written, 0))::BIGINT AS squad_items,
    sum(if(endpoint = 'fixtures', written, 0))::BIGINT AS fixture_items,
    count(fixture_id) FILTER (landed) AS stat_items,
    sum(if(endpoint = 'fixtures/players', written, 0))::BIGINT AS stat_blocks
FROM outcomes
GROUP BY club_id, run_id, landed
