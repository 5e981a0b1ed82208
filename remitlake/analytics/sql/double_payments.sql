WITH operations AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, amount,
        min(transaction_dt) AS transaction_dt
    FROM dated
    WHERE currency_code IS NOT NULL AND amount > 0
    GROUP BY ALL
)
SELECT *, lag(operation_id) OVER w AS previous_id,
    (epoch_us(transaction_dt) - epoch_us(lag(transaction_dt) OVER w)) / 1e6 AS gap_seconds
FROM operations
WINDOW w AS (
    PARTITION BY account_number_from, account_number_to, currency_code, amount
    ORDER BY transaction_dt, operation_id)
QUALIFY gap_seconds <= 60
