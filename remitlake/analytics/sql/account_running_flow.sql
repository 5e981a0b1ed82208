WITH sides AS (
    SELECT sender AS account, currency_code, transaction_dt, -amount AS flow FROM valid
    UNION ALL
    SELECT receiver, currency_code, transaction_dt, amount FROM valid
),
instants AS (
    SELECT account, currency_code, transaction_dt, count(*) AS entries,
        sum(CAST(flow AS DECIMAL(30, 6))) AS moved
    FROM sides
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (moved), CAST(round(moved, 2) AS DOUBLE) AS movement,
    CAST(round(sum(moved) OVER (PARTITION BY account, currency_code ORDER BY transaction_dt), 2)
        AS DOUBLE) AS running_flow
FROM instants
