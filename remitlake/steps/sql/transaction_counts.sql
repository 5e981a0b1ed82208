SELECT day, currency_code, count(*) AS row_count FROM dated GROUP BY ALL
