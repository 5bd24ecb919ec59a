SELECT *, row_number() OVER (PARTITION BY club_id ORDER BY matches DESC, label)::INT AS seq
FROM (
    SELECT
        club_id,
        CASE result WHEN 'W' THEN 'Menang' WHEN 'D' THEN 'Seri' ELSE 'Kalah' END AS label,
        count(*) AS matches
    FROM report_matches
    WHERE result IS NOT NULL
    GROUP BY club_id, result
)
