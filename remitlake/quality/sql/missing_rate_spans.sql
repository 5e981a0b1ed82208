WITH used AS (
    SELECT currency_code, day, count(*) AS n, sum(abs(amount)) AS local
    FROM dated
    WHERE NOT is_base AND currency_code IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT s.currency_code, c.day, EXISTS (
        FROM quotes q
        WHERE q.currency_code = s.currency_code AND q.day = c.day AND q.rate > 0
            AND q.currency_code_with IN (FROM base_codes)) AS has_rate
    FROM (SELECT currency_code, min(day) AS low, max(day) AS high FROM used GROUP BY ALL) s
    JOIN calendar c ON c.day BETWEEN low AND high
),
runs AS (
    SELECT *, count(*) FILTER (has_rate) OVER (PARTITION BY currency_code ORDER BY day) AS run
    FROM days
)
SELECT currency_code, min(day) AS first_day, max(day) AS last_day,
    CAST(count(*) AS INTEGER) AS day_count,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, coalesce(sum(local), 0) AS local_amount
FROM runs LEFT JOIN used USING (currency_code, day)
WHERE NOT has_rate
GROUP BY currency_code, run
