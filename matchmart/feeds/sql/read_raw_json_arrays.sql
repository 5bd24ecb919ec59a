SELECT ord, player_index, club_id, team_id, player_id, full_name AS name, position
FROM roster_entries
UNION
SELECT ord, if(players IS NULL, -2, -1), club_id, team.id, NULL, NULL, NULL
FROM squads
WHERE coalesce(len(players), 0) = 0
