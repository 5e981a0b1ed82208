WITH known AS (
    FROM quotes
    WHERE rate > 0 AND currency_code_with IN (FROM base_codes)
    QUALIFY row_number() OVER (
        PARTITION BY currency_code, date_update ORDER BY currency_code_with DESC, rate DESC) = 1
)
SELECT
    t.day AS date_update,
    t.currency_code AS currency_from,
    sum(amount * if(is_base, 1, k.rate)) AS amount_total,
    count(*) AS cnt_transactions,
    count(*) FILTER (NOT is_base AND k.day < t.day) AS cnt_carried,
    count(*) FILTER (NOT is_base AND k.rate IS NULL) AS cnt_without_rate
FROM dated t ASOF LEFT JOIN known k
    ON t.currency_code = k.currency_code AND t.transaction_dt >= k.date_update
GROUP BY t.day, t.currency_code
