SELECT delivery_date, object_key, count(line_no) AS lines_read,
    count(*) FILTER (reason IS NULL
        AND time > coalesce((SELECT max(transaction_dt) FROM staged), '-infinity')) AS new_rows
FROM (SELECT DISTINCT 'transactions' AS dataset, delivery_date, object_key FROM transaction_lines)
LEFT JOIN checked_lines USING (dataset, delivery_date, object_key)
GROUP BY delivery_date, object_key
