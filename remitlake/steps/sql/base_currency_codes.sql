SELECT currency_code, count(*) AS row_count
FROM priced
WHERE is_base AND country = 'usa'
GROUP BY ALL
