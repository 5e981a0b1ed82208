WITH texts AS (
    SELECT delivery_date, object_key, line_text, count(*) AS n
    FROM records
    WHERE dataset = 'transactions' AND is_data
    GROUP BY ALL
),
files AS (
    SELECT delivery_date, object_key, count(*) FILTER (is_data) AS lines,
        lag(delivery_date) OVER versions AS previous_date,
        lag(count(*) FILTER (is_data), 1, 0) OVER versions AS previous_lines
    FROM records
    WHERE dataset = 'transactions'
    GROUP BY delivery_date, object_key
    WINDOW versions AS (PARTITION BY object_key ORDER BY delivery_date)
),
compared AS (
    SELECT *, (
        SELECT CAST(coalesce(sum(least(a.n, b.n)), 0) AS BIGINT)
        FROM texts a JOIN texts b USING (object_key, line_text)
        WHERE object_key = f.object_key AND a.delivery_date = f.delivery_date
            AND b.delivery_date = f.previous_date) AS kept
    FROM files f
)
SELECT delivery_date, object_key, previous_date, kept, lines - kept AS added,
    previous_lines - kept AS removed, previous_date IS NOT NULL AND added + removed = 0 AS is_stale
FROM compared
