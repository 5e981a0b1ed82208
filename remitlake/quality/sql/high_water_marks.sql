WITH sources AS (
    SELECT 'transactions' AS table_name, country AS source, count(*) AS row_count,
        max(transaction_dt) AS source_mark
    FROM stg_transactions GROUP BY country
    UNION ALL
    SELECT 'currencies', currency_code, count(*), max(date_update)
    FROM stg_currencies GROUP BY currency_code
)
SELECT *,
    max(source_mark) OVER (PARTITION BY table_name) AS table_mark,
    strftime(source_mark, '%Y-%m-%d %H:%M:%S') AS mark_text,
    (epoch_us(table_mark) - epoch_us(source_mark)) / 1e6 AS lag_seconds
FROM sources
