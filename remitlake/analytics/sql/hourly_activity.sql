WITH hours AS (
    SELECT country, day, CAST(hour(transaction_dt) AS INTEGER) AS hour, count(*) AS n,
        sum(size) AS gross
    FROM dated
    GROUP BY ALL
)
SELECT country, CAST(isodow(day) AS INTEGER) AS weekday, hour, CAST(sum(n) AS BIGINT) AS row_count,
    sum(gross) AS gross, max(n) AS peak_rows,
    sum(n) / sum(sum(n)) OVER (PARTITION BY country) AS row_share
FROM hours
GROUP BY country, weekday, hour
