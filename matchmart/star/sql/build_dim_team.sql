SELECT * FROM dim_team
