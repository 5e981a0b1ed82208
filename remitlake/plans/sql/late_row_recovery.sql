WITH per_delivery AS (
    SELECT * EXCLUDE (object_key, line_no), count(*) AS copies
    FROM delivered_transactions
    GROUP BY ALL
),
balance AS (
    SELECT * EXCLUDE (delivery_date, copies), max(copies) AS copies, min(delivery_date) AS delivered
    FROM per_delivery
    GROUP BY ALL
    UNION ALL
    SELECT * EXCLUDE (delivery_date), -1, NULL FROM loaded_transactions
)
SELECT * EXCLUDE (copies, delivered), CAST(sum(copies) AS BIGINT) AS missing_copies,
    min(delivered) AS first_delivery
FROM balance
GROUP BY ALL
HAVING sum(copies) > 0
