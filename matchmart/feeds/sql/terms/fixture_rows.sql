-- Every fetch of a match, once.
SELECT DISTINCT
    ord, run_id, club_id, fetched_at,
    fixture.id AS match_id,
    fixture.date AS kickoff,
    CASE WHEN regexp_matches(kickoff, '^\d{4}-\d\d-\d\d') AND kickoff NOT LIKE '0000%'
        THEN try_cast(left(kickoff, 10) AS DATE) END AS full_date,
    fixture.status.short AS status,
    fixture.venue AS venue,
    league.id AS league_id,
    league.name AS competition,
    league.season AS season,
    league.round AS round_label,
    try_cast(regexp_extract(round_label, '(?:^|-)[\s\pZ]*\+?(\d+)[\s\pZ]*$', 1) AS INT)
        AS matchweek,
    teams.home AS home,
    teams.away AS away,
    teams.home.id AS home_team_id,
    teams.away.id AS away_team_id,
    goals.home AS home_goals,
    goals.away AS away_goals,
    if(home_team_id = club_id, 'home', 'away') AS side,
    if(side = 'home', home_goals, away_goals) AS goals_for,
    if(side = 'home', away_goals, home_goals) AS goals_against,
    ['L', 'D', 'W'][2 + sign(goals_for::BIGINT - goals_against)] AS result
FROM fixtures
