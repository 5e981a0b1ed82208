FROM mart_prior ANTI JOIN metrics_per_quote USING (date_update, currency_from)
UNION ALL
SELECT new.* FROM metrics_per_quote new LEFT JOIN mart_prior USING (date_update, currency_from)
