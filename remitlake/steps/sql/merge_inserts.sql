FROM metrics ANTI JOIN mart_prior USING (date_update, currency_from)
