WITH compared AS (
    SELECT CAST(month + to_months(shift) AS DATE) AS month, sender,
        bool_or(shift = 0) AS is_active, bool_or(shift = 1) AS was_active,
        coalesce(sum(size) FILTER (shift = 0), 0) AS gross,
        coalesce(sum(size) FILTER (shift = 1), 0) AS previous_gross
    FROM dated, (VALUES (0), (1)) AS shifts(shift)
    GROUP BY ALL
),
moves AS (
    SELECT *, CASE WHEN month = min(month) OVER (PARTITION BY sender) THEN 'new'
        WHEN is_active AND was_active THEN 'retained' WHEN is_active THEN 'returned'
        ELSE 'lost' END AS movement
    FROM compared
    WHERE month <= (SELECT max(month) FROM dated)
)
SELECT month, movement, count(*) AS senders, sum(gross) AS gross,
    sum(previous_gross) AS previous_gross
FROM moves
GROUP BY ALL
