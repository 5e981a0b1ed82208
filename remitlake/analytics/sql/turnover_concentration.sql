WITH ranked AS (
    SELECT month, currency_code, sum(size) AS x,
        row_number() OVER (PARTITION BY month, currency_code ORDER BY sum(size)) AS i,
        count(*) OVER (PARTITION BY month, currency_code) AS n
    FROM dated
    GROUP BY month, currency_code, sender
    HAVING sum(size) > 0
)
SELECT month, currency_code, n AS senders, sum(x) AS gross, max(x) / gross AS top_share,
    sum(x) FILTER (i > n - ceil(n / 100)) / gross AS top_percent_share,
    sum((2 * i - n - 1) * x) / (n * gross) AS gini
FROM ranked
GROUP BY month, currency_code, n
