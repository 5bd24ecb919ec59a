SELECT 'dim_team' AS table_name, id::VARCHAR AS row_key, [name, founded::VARCHAR, logo] AS fields
FROM (
    SELECT (1, ord, 0) AS turn, team.id, team.name, team.logo, team.founded FROM team_info
    UNION ALL
    SELECT (0, ord, 0), home.id, home.name, home.logo, NULL FROM fixture_rows
    UNION ALL
    SELECT (0, ord, 1), away.id, away.name, away.logo, NULL FROM fixture_rows
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1

UNION ALL
SELECT 'dim_venue', id::VARCHAR, [name, city, capacity::VARCHAR]
FROM (
    SELECT (1, ord) AS turn, venue.id, venue.name, venue.city, venue.capacity FROM team_info
    UNION ALL
    SELECT (0, ord), venue.id, venue.name, venue.city, NULL FROM fixture_rows
)
WHERE id <> 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn DESC) = 1

UNION ALL
SELECT
    'dim_player', player_id::VARCHAR,
    [team_id::VARCHAR, full_name, position, NULL, NULL, NULL, NULL]
FROM (
    SELECT (1, ord, 0, player_index) AS turn, player_id, team_id, full_name, position
    FROM roster_entries
    UNION ALL
    SELECT (0, ord, block_index, player_index), player_id, team_id, player_name, s.games.position
    FROM listings
)
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY turn DESC) = 1

UNION ALL
SELECT DISTINCT
    'dim_date', full_date::VARCHAR,
    [dayname(full_date), month(full_date)::VARCHAR, year(full_date)::VARCHAR]
FROM fixture_rows
WHERE full_date IS NOT NULL

UNION ALL
SELECT
    'fact_match', match_id::VARCHAR,
    [
        full_date::VARCHAR, venue.id::VARCHAR, home_team_id::VARCHAR, away_team_id::VARCHAR,
        competition, home_goals::VARCHAR, away_goals::VARCHAR, NULL, league_id::VARCHAR,
        season::VARCHAR
    ]
FROM fixture_rows
WHERE match_id IS NOT NULL
QUALIFY ord = max(ord) OVER (PARTITION BY match_id)

UNION ALL
SELECT
    'fact_player_stat', match_id || '/' || player_id,
    [
        team_id::VARCHAR,
        s.games.minutes::VARCHAR,
        coalesce(s.goals.total, 0)::VARCHAR,
        coalesce(s.goals.assists, 0)::VARCHAR,
        coalesce(s.shots.total, 0)::VARCHAR,
        coalesce(s.shots."on", 0)::VARCHAR,
        coalesce(s.passes.total, 0)::VARCHAR,
        try_cast(s.passes.accuracy AS DECIMAL(5, 2))::VARCHAR,
        coalesce(s.tackles.total, 0)::VARCHAR,
        coalesce(s.cards.yellow, 0)::VARCHAR,
        coalesce(s.cards.red, 0)::VARCHAR,
        try_cast(try_cast(s.games.rating AS DECIMAL(18, 1)) AS DECIMAL(3, 1))::VARCHAR
    ]
FROM last_figures
WHERE NOT is_keeper

UNION ALL
SELECT
    'fact_gk_stat', match_id || '/' || player_id,
    [
        s.games.minutes::VARCHAR,
        s.goals.saves::VARCHAR,
        s.goals.conceded::VARCHAR,
        (coalesce(s.games.minutes > 0, false) AND coalesce(s.goals.conceded = 0, true))::VARCHAR,
        team_id::VARCHAR
    ]
FROM last_figures
WHERE is_keeper
