SELECT day, currency_code, count(*) / count(DISTINCT sender) AS rows_per_sender
FROM dated
GROUP BY ALL
