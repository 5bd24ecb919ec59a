-- The runs that fetched a club's own, non-empty roster.
SELECT DISTINCT club_id, run_id FROM squads WHERE team.id = club_id AND len(players) > 0
