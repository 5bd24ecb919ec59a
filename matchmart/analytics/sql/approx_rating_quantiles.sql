SELECT
    team_id, position,
    len(sorted) AS ratings,
    sorted[(ratings + 9) // 10] AS p10,
    sorted[(ratings + 1) // 2] AS p50,
    sorted[(9 * ratings + 9) // 10] AS p90
FROM (
    SELECT
        team_id,
        upper(coalesce(s.games.position, '')) AS position,
        list_sort(list(rating)) AS sorted
    FROM (SELECT *, try_cast(s.games.rating AS DECIMAL(3, 1)) AS rating FROM appearances)
    WHERE rating BETWEEN 0 AND 10
    GROUP BY ALL
)
