SELECT
    *,
    dayname(full_date) AS day_of_week,
    month(full_date)::INT AS month,
    year(full_date)::INT AS year
FROM dim_date
