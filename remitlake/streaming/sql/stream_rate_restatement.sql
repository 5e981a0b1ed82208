WITH versions AS (
    SELECT *, CAST(date_update AS DATE) AS day
    FROM (FROM delivered_rates UNION ALL BY NAME FROM stg_currencies)
    QUALIFY rank() OVER (PARTITION BY day ORDER BY delivery_date DESC NULLS LAST) = 1
),
final_rates AS (
    SELECT day, currency_code, first(currency_code_div ORDER BY
        date_update DESC, currency_code_with DESC, currency_code_div DESC NULLS LAST) AS final_rate
    FROM versions
    WHERE currency_code_with IN (FROM base_codes)
    GROUP BY ALL
),
totals AS (
    SELECT day, currency_code, sum(amount * if(is_base, 1, final_rate)) AS total
    FROM dated LEFT JOIN final_rates USING (day, currency_code)
    GROUP BY ALL
)
SELECT metrics.* REPLACE (total AS amount_total)
FROM metrics JOIN totals ON date_update = day AND currency_from IS NOT DISTINCT FROM currency_code
