SELECT
    *,
    NULL::VARCHAR AS nationality, NULL::DATE AS birth_date,
    NULL::INT AS height_cm, NULL::INT AS weight_kg
FROM dim_player
