FROM metrics WHERE date_update BETWEEN '2024-01-01' AND '2024-01-31'
UNION ALL
FROM mart_prior WHERE date_update NOT BETWEEN '2024-01-01' AND '2024-01-31'
