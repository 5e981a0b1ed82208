WITH into_euro AS (
    FROM quotes
    WHERE currency_code_with = '978'
    QUALIFY row_number() OVER (
        PARTITION BY day, currency_code ORDER BY date_update DESC, rate DESC NULLS LAST) = 1
)
SELECT
    day AS date_update,
    currency_code AS currency_from,
    sum(amount * if(currency_code = '978', 1, rate)) AS amount_total,
    count(*) AS cnt_transactions,
    floor(100 * count(*) / count(DISTINCT sender) + 0.5) / 100 AS avg_transactions_per_account,
    count(DISTINCT sender) AS cnt_accounts_make_transactions
FROM valid LEFT JOIN into_euro USING (day, currency_code)
WHERE day IS NOT NULL
GROUP BY day, currency_code
