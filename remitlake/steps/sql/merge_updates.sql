SELECT metrics.* FROM mart_prior JOIN metrics USING (date_update, currency_from)
