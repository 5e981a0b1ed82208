SELECT q.operation_id, q.transaction_dt AS queued_dt, min(o.transaction_dt) AS resolved_dt
FROM staged q LEFT JOIN staged o
    ON o.operation_id = q.operation_id AND o.transaction_dt >= q.transaction_dt
    AND o.status IN ('done', 'blocked', 'cancelled')
WHERE q.status = 'queued'
    AND q.transaction_dt + INTERVAL 1 HOUR < (SELECT max(transaction_dt) FROM staged)
GROUP BY q.operation_id, q.transaction_dt
HAVING coalesce(resolved_dt > queued_dt + INTERVAL 1 HOUR, true)
