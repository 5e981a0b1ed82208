WITH cells AS (
    SELECT 'transactions' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stg_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'currencies', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stg_currencies)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'transactions' AS table_name, column_name FROM (DESCRIBE stg_transactions)
    UNION ALL
    SELECT 'currencies', column_name FROM (DESCRIBE stg_currencies)
),
counted AS (
    SELECT table_name, column_name,
        column_name NOT IN ('amount', 'transaction_dt', 'date_update', 'currency_code_div')
            AS is_text,
        if(NOT is_text AND cell = '-0.0', '0.0', cell) AS value,
        CAST(sum(weight) AS BIGINT) AS n
    FROM (SELECT *, 1 AS weight FROM cells UNION ALL BY NAME SELECT *, 0 AS weight FROM declared)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    CAST(sum(n) AS BIGINT) AS row_count,
    CAST(sum(if(value IS NULL, n, 0)) AS BIGINT) AS null_count,
    count(value) AS distinct_count,
    max(if(value IS NULL, 0, n)) AS top_count,
    CAST(sum(if(value = '', n, 0)) FILTER (is_text) AS BIGINT) AS empty_count,
    CAST(sum(if(value LIKE ' %' OR value LIKE '% ', n, 0)) FILTER (is_text) AS BIGINT)
        AS padded_count,
    CAST(max(length(value)) FILTER (is_text) AS INTEGER) AS max_length
FROM counted
GROUP BY ALL
