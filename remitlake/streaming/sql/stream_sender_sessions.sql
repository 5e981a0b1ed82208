WITH instants AS (
    SELECT sender, transaction_dt, count(*) AS n,
        transaction_dt > lag(transaction_dt) OVER (PARTITION BY sender ORDER BY transaction_dt)
            + INTERVAL 30 MINUTE AS after_gap
    FROM dated
    GROUP BY sender, transaction_dt
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_gap) OVER (PARTITION BY sender ORDER BY transaction_dt) AS session
    FROM instants
)
SELECT sender, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
    CAST(sum(n) AS BIGINT) AS row_count
FROM numbered
GROUP BY sender, session
