WITH weekly AS (
    SELECT week, currency_code, count(*) AS n, sum(abs(amount)) AS local, sum(size) AS gross,
        local / n AS mean_size, gross / local AS mean_rate
    FROM dated
    WHERE dollars IS NOT NULL
    GROUP BY week, currency_code
    HAVING local > 0
)
SELECT b.week AS week_start, b.currency_code, b.gross, b.gross - a.gross AS change,
    (b.n - a.n) * a.mean_size * a.mean_rate AS count_effect,
    b.n * (b.mean_size - a.mean_size) * a.mean_rate AS size_effect,
    b.local * (b.mean_rate - a.mean_rate) AS rate_effect
FROM weekly a JOIN weekly b ON a.currency_code = b.currency_code AND a.week + 7 = b.week
