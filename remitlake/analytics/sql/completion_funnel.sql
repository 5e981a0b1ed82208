WITH operations AS (
    SELECT CAST(date_trunc('week', min(transaction_dt)) AS DATE) AS week_start,
        min(country) AS country,
        coalesce(min(list_position(['done', 'blocked', 'cancelled'], status)), 4) AS outcome,
        (epoch_us(min(transaction_dt) FILTER (status = 'done')) - epoch_us(min(transaction_dt))) / 1e6
            AS delay
    FROM staged
    WHERE day IS NOT NULL
    GROUP BY operation_id
),
groups AS (
    SELECT week_start, country, count(*) AS operations,
        count(*) FILTER (outcome = 1) AS done_count, count(*) FILTER (outcome = 2) AS blocked_count,
        count(*) FILTER (outcome = 3) AS cancelled_count,
        count(*) FILTER (outcome = 4) AS open_count,
        list(delay ORDER BY delay) FILTER (delay > 0) AS delays
    FROM operations
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(len(delays) * 50 + 99) // 100] AS median_seconds,
    delays[(len(delays) * 95 + 99) // 100] AS p95_seconds
FROM groups
