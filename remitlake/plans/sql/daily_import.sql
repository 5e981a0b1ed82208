WITH times AS (
    SELECT dataset, delivery_date, max(time) AS time
    FROM checked_lines
    WHERE reason IS NULL
    GROUP BY ALL
    UNION ALL SELECT 'rates', '-infinity', max(date_update) FROM stg_currencies
    UNION ALL SELECT 'transactions', '-infinity', max(transaction_dt) FROM stg_transactions
),
files AS (
    SELECT DISTINCT delivery_date, dataset, object_key,
        (SELECT max(time) FROM times t
         WHERE t.dataset = f.dataset AND CAST(t.delivery_date AS DATE) < f.delivery_date) AS mark
    FROM file_lines f
)
SELECT
    delivery_date, dataset, object_key, mark,
    count(line_no) AS lines_read,
    count(reason) AS rejected,
    count(line_no) FILTER (reason IS NULL AND time <= mark) AS skipped,
    count(line_no) FILTER (reason IS NULL AND (time > mark OR mark IS NULL)) AS appended
FROM files LEFT JOIN checked_lines USING (delivery_date, dataset, object_key)
GROUP BY ALL
