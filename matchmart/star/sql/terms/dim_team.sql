SELECT
    club_id, id AS team_id, name AS team_name, 'Premier League' AS league,
    founded AS founded_year, logo AS logo_url
FROM (
    SELECT club_id, run_id, (0, ord, 0) AS turn, team.id, team.name, team.logo, team.founded
    FROM profiles
    UNION ALL
    SELECT club_id, run_id, (1, ord, 0), home.id, home.name, home.logo, NULL FROM fixture_rows
    UNION ALL
    SELECT club_id, run_id, (1, ord, 1), away.id, away.name, away.logo, NULL FROM fixture_rows
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY club_id, id ORDER BY run_id DESC, turn) = 1
