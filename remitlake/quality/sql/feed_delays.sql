WITH sorted AS (
    SELECT CAST(transaction_dt AS DATE) AS day, country, count(*) AS n,
        list_sort(list((epoch_us(received_at) - epoch_us(transaction_dt)) / 1e6)) AS delays
    FROM accepted_messages
    GROUP BY ALL
)
SELECT day, country, n AS row_count, delays[(n * 50 + 99) // 100] AS median_seconds,
    delays[(n * 95 + 99) // 100] AS p95_seconds, delays[(n * 99 + 99) // 100] AS p99_seconds,
    delays[n] AS max_seconds
FROM sorted
