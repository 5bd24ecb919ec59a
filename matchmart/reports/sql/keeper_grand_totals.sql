SELECT * FROM keeping_by_club
