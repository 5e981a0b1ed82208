SELECT day, count(*) AS row_count, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM staged
GROUP BY day
