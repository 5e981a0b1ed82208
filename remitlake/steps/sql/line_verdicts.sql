SELECT delivery_date, object_key, coalesce(reason, 'accepted') AS verdict, count(*) AS line_count
FROM checked_lines
WHERE dataset = 'transactions'
GROUP BY ALL
