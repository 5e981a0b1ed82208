SELECT day, currency_code, count(*) AS row_count, count(DISTINCT sender) AS senders
FROM dated
GROUP BY ALL
