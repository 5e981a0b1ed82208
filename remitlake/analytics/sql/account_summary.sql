WITH sides AS (
    SELECT sender AS account, receiver AS other, true AS sent, size, transaction_dt FROM priced
    UNION ALL
    SELECT receiver, sender, false, size, transaction_dt FROM priced
)
SELECT account, count(*) FILTER (sent) AS sent_rows, count(*) FILTER (NOT sent) AS received_rows,
    coalesce(sum(size) FILTER (sent), 0) AS sent_gross,
    coalesce(sum(size) FILTER (NOT sent), 0) AS received_gross,
    count(DISTINCT other) FILTER (other <> account) AS counterparties,
    min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt
FROM sides
GROUP BY account
