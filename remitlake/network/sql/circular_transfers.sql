WITH legs AS (
    SELECT DISTINCT operation_id, sender, receiver, currency_code, amount, transaction_dt AS time
    FROM dated
    WHERE amount > 0 AND sender <> receiver
),
circles AS (
    SELECT a.*, 2 AS size, b.time AS closed
    FROM legs a JOIN legs b USING (currency_code, amount)
    WHERE b.sender = a.receiver AND b.receiver = a.sender AND b.time > a.time
    UNION ALL
    SELECT a.*, 3, c.time
    FROM legs a JOIN legs b USING (currency_code, amount) JOIN legs c USING (currency_code, amount)
    WHERE b.sender = a.receiver AND c.sender = b.receiver AND c.receiver = a.sender
        AND b.time > a.time AND c.time > b.time
)
SELECT operation_id, sender AS account_number_from, receiver AS account_number_to, currency_code,
    amount, time AS transaction_dt, min(size) AS legs,
    first(closed ORDER BY size, closed) AS returned_at
FROM circles
WHERE closed <= time + INTERVAL 24 HOUR
GROUP BY ALL
