WITH sorted AS (
    SELECT month, currency_code, count(*) AS n, list(size ORDER BY size) AS sizes
    FROM dated
    WHERE size IS NOT NULL
    GROUP BY ALL
)
SELECT month, currency_code, n AS row_count,
    sizes[(n * 25 + 99) // 100] AS p25, sizes[(n * 50 + 99) // 100] AS p50,
    sizes[(n * 75 + 99) // 100] AS p75, sizes[(n * 90 + 99) // 100] AS p90,
    sizes[(n * 99 + 99) // 100] AS p99, sizes[n] AS largest
FROM sorted
