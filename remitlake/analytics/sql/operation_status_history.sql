WITH run_starts AS (
    FROM staged
    WHERE day IS NOT NULL
    WINDOW w AS (PARTITION BY operation_id ORDER BY transaction_dt, status_rank, status)
    QUALIFY lag([status]) OVER w IS DISTINCT FROM [status]
)
SELECT operation_id, CAST(row_number() OVER w AS INTEGER) AS version, status,
    transaction_dt AS valid_from, lead(transaction_dt) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM run_starts
WINDOW w AS (PARTITION BY operation_id ORDER BY transaction_dt, status_rank, status)
