WITH payments AS (
    SELECT sender, receiver, currency_code, amount, transaction_dt, day, min(operation_id) AS id
    FROM dated
    WHERE amount > 0
    GROUP BY ALL
)
SELECT r.operation_id, r.account_number_from, r.account_number_to, r.currency_code, r.amount,
    r.transaction_dt, p.id AS payment_id, p.transaction_dt AS payment_dt,
    CAST(r.day - p.day AS INTEGER) AS days_after
FROM dated r ASOF LEFT JOIN payments p
    ON r.sender = p.sender AND r.receiver = p.receiver AND r.currency_code = p.currency_code
    AND -r.amount = p.amount AND r.transaction_dt >= p.transaction_dt
WHERE r.amount < 0
