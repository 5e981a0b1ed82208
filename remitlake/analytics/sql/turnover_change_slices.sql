WITH slices AS (
    SELECT month, country, currency_code, transaction_type, sum(size) AS gross
    FROM dated
    WHERE size IS NOT NULL
    GROUP BY month, CUBE (country, currency_code, transaction_type)
    HAVING grouping(country, currency_code, transaction_type) < 7
        AND (grouping(country) = 1 OR country IS NOT NULL)
        AND (grouping(currency_code) = 1 OR currency_code IS NOT NULL)
        AND (grouping(transaction_type) = 1 OR transaction_type IS NOT NULL)
),
overall AS (SELECT month, sum(size) AS gross FROM dated WHERE size IS NOT NULL GROUP BY month),
compared AS (
    SELECT b.month, country, currency_code, transaction_type,
        coalesce(sum(s.gross) FILTER (s.month = b.month), 0) AS gross,
        coalesce(sum(s.gross * b.gross / a.gross) FILTER (s.month = a.month), 0) AS expected
    FROM overall a
    JOIN overall b ON a.month + INTERVAL 1 MONTH = b.month AND a.gross > 0
    JOIN slices s ON s.month IN (a.month, b.month)
    GROUP BY ALL
)
SELECT month,
    CAST(row_number() OVER (PARTITION BY month ORDER BY round(abs(gross - expected), 2) DESC,
        country NULLS FIRST, currency_code NULLS FIRST,
        transaction_type NULLS FIRST) AS INTEGER) AS place,
    * EXCLUDE (month)
FROM compared
QUALIFY place <= 20
