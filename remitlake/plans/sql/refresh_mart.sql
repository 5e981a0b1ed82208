FROM metrics
UNION ALL
FROM mart_prior old ANTI JOIN metrics new
    ON old.date_update = new.date_update
    AND old.currency_from IS NOT DISTINCT FROM new.currency_from
