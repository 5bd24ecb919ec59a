SELECT * FROM fact_player_stat
