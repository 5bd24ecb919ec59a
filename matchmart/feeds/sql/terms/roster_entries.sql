SELECT * EXCLUDE (entry), entry.id AS player_id, entry.name AS full_name, entry.position
FROM (
    SELECT
        ord, run_id, club_id, team.id AS team_id,
        unnest(players) AS entry,
        (generate_subscripts(players, 1) - 1)::INT AS player_index
    FROM (SELECT DISTINCT * FROM squads)
)
