SELECT time_bucket(INTERVAL 15 MINUTE, transaction_dt) - to_minutes(15 * back) AS window_start,
    currency_code, count(*) AS row_count, sum(size) AS gross
FROM dated, range(4) AS steps(back)
GROUP BY ALL
