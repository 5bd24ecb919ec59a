SELECT
    club_id,
    count(*) FILTER (kind = 'team') AS dim_team,
    count(*) FILTER (kind = 'venue') AS dim_venue,
    count(*) FILTER (kind = 'date') AS dim_date,
    count(*) FILTER (kind = 'player') AS dim_player,
    count(*) FILTER (kind = 'match') AS fact_match,
    count(*) FILTER (kind = 'outfield') AS fact_player_stat,
    count(*) FILTER (kind = 'keeper') AS fact_gk_stat,
    count(DISTINCT kind) = 7 AS complete
FROM (
    SELECT club_id, 'team' AS kind FROM dim_team
    UNION ALL SELECT club_id, 'venue' FROM dim_venue
    UNION ALL SELECT club_id, 'date' FROM dim_date
    UNION ALL SELECT club_id, 'player' FROM dim_player
    UNION ALL SELECT club_id, 'match' FROM matches
    UNION ALL SELECT club_id, 'outfield' FROM fact_player_stat
    UNION ALL SELECT club_id, 'keeper' FROM fact_gk_stat
)
GROUP BY club_id
