SELECT
    day AS date_update,
    currency_code AS currency_from,
    sum(dollars) AS amount_total,
    sum(size) AS amount_gross,
    sum((dollars - size) / 2) AS amount_negative,
    count(*) AS cnt_transactions,
    count(*) FILTER (amount < 0) AS cnt_negative
FROM dated
GROUP BY ALL
