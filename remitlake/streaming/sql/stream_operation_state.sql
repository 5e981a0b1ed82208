SELECT operation_id, last(status ORDER BY transaction_dt, status_rank, status) AS status,
    min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
    min(transaction_dt) FILTER (status = 'done') AS done_dt, count(*) AS reports
FROM staged
WHERE day IS NOT NULL
GROUP BY operation_id
