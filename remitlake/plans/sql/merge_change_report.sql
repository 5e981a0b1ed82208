WITH old AS (
    SELECT date_update, currency_from, count(*) AS old_rows, sum(amount_total) AS old_total,
        CAST(sum(cnt_transactions) AS BIGINT) AS old_count
    FROM mart_prior
    GROUP BY ALL
)
SELECT
    coalesce(old.date_update, new.date_update) AS date_update,
    coalesce(old.currency_from, new.currency_from) AS currency_from,
    CASE WHEN old_rows IS NULL THEN 'insert' WHEN new.date_update IS NULL THEN 'keep'
        ELSE 'update' END AS action,
    coalesce(old_rows, 0) AS old_rows,
    old_total,
    old_count,
    new.amount_total AS new_total,
    new.cnt_transactions AS new_count
FROM old FULL JOIN metrics new
    ON old.date_update = new.date_update
    AND old.currency_from IS NOT DISTINCT FROM new.currency_from
