WITH compared AS (
    SELECT CAST(month + to_months(shift) AS DATE) AS month, sender,
        coalesce(sum(size) FILTER (shift = 0), 0) AS gross,
        coalesce(sum(size) FILTER (shift = 1), 0) AS previous_gross
    FROM dated, (VALUES (0), (1)) AS shifts(shift)
    GROUP BY ALL
),
moves AS (
    SELECT *, round(gross - previous_gross, 2) AS change, if(change > 0, 'up', 'down') AS direction
    FROM compared
    WHERE change <> 0
        AND month > (SELECT min(month) FROM dated) AND month <= (SELECT max(month) FROM dated)
)
SELECT month, direction,
    CAST(row_number() OVER (
        PARTITION BY month, direction ORDER BY abs(change) DESC, sender) AS INTEGER) AS place,
    sender, gross, previous_gross
FROM moves
QUALIFY place <= 10
