SELECT CAST(grouping(month, country, currency_code, transaction_type) AS INTEGER) AS rolled_up,
    month, country, currency_code, transaction_type,
    sum(dollars) AS net, sum(size) AS gross, count(*) AS row_count,
    count(DISTINCT sender) AS senders
FROM dated
GROUP BY CUBE (month, country, currency_code, transaction_type)
HAVING count(*) > 0
