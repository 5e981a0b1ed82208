WITH grid AS (
    SELECT c.day, k.currency_code, if(count(t.day) = 0, 0, sum(dollars)) AS turnover
    FROM calendar c
    CROSS JOIN (SELECT DISTINCT currency_code FROM dated) k
    LEFT JOIN dated t ON t.day = c.day AND t.currency_code IS NOT DISTINCT FROM k.currency_code
    GROUP BY ALL
),
moves AS (
    SELECT *, lag(turnover) OVER (PARTITION BY currency_code ORDER BY day) AS previous,
        turnover - previous AS change
    FROM grid
)
SELECT day, currency_code, turnover, change, change / nullif(abs(previous), 0) AS change_ratio,
    change / nullif(sum(abs(change)) OVER (PARTITION BY day), 0) AS share_of_change
FROM moves
