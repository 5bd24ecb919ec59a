SELECT * FROM listings WHERE team_id = club_id AND player_id IS NOT NULL
