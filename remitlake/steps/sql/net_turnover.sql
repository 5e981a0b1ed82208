SELECT day, currency_code, sum(amount) AS amount, rate, sum(dollars) AS dollars
FROM dated
GROUP BY ALL
