WITH new AS (
    FROM metrics
    WHERE date_update >= coalesce((SELECT max(date_update) FROM mart_prior), '-infinity')
)
FROM new
UNION ALL
FROM mart_prior old ANTI JOIN new
    ON old.date_update = new.date_update
    AND old.currency_from IS NOT DISTINCT FROM new.currency_from
