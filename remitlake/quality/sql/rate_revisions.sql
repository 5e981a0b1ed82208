WITH held AS (
    SELECT delivery_date, currency_code, currency_code_with, date_update,
        max(currency_code_div) AS rate
    FROM delivered_rates
    GROUP BY ALL
),
steps AS (
    SELECT delivery_date AS later, lag(delivery_date) OVER w AS earlier,
        lag(max(date_update)) OVER w AS earlier_latest
    FROM held
    GROUP BY delivery_date
    WINDOW w AS (ORDER BY delivery_date)
),
compared AS (
    SELECT later, earlier_latest, currency_code, currency_code_with, date_update,
        bool_or(delivery_date = earlier) AS in_old, bool_or(delivery_date = later) AS in_new,
        max(rate) FILTER (delivery_date = earlier) AS old_rate,
        max(rate) FILTER (delivery_date = later) AS new_rate
    FROM steps JOIN held ON delivery_date IN (earlier, later)
    GROUP BY ALL
)
SELECT later AS delivery_date, currency_code, currency_code_with, date_update,
    CASE WHEN NOT in_new THEN 'withdrawn'
        WHEN in_old AND old_rate IS DISTINCT FROM new_rate THEN 'revised'
        WHEN NOT in_old AND date_update <= earlier_latest THEN 'backdated' END AS change,
    old_rate, new_rate
FROM compared
WHERE change IS NOT NULL
