SELECT * FROM fact_gk_stat
