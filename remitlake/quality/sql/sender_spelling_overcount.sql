SELECT day AS date_update, currency_code AS currency_from, count(DISTINCT sender) AS sender_texts,
    count(DISTINCT CAST(sender AS DECIMAL(38, 18))) AS sender_numbers,
    sender_texts - sender_numbers AS overcount
FROM dated
GROUP BY day, currency_code
