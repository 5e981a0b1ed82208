WITH RECURSIVE direct AS (
    SELECT day, currency_code AS source, currency_code_with AS target,
        first(rate ORDER BY date_update DESC, rate DESC) AS rate
    FROM quotes
    WHERE rate > 0 AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    FROM direct
    UNION ALL
    FROM (SELECT day, target AS source, source AS target, 1 / rate FROM direct)
    ANTI JOIN direct USING (day, source, target)
),
routes(day, currency_code, rate, path) AS (
    SELECT day, currency_code, CAST(1 AS DOUBLE), [currency_code] FROM calendar, base_codes
    UNION ALL
    SELECT p.day, p.source, p.rate * r.rate, list_append(r.path, p.source)
    FROM routes r JOIN pairs p ON p.day = r.day AND p.target = r.currency_code
    WHERE NOT list_contains(r.path, p.source) AND p.source NOT IN (FROM base_codes)
),
best AS (
    SELECT day, currency_code, CAST(len(path) - 1 AS INTEGER) AS hops, rate
    FROM routes
    QUALIFY row_number() OVER (PARTITION BY day, currency_code ORDER BY len(path), rate DESC) = 1
)
SELECT day AS date_update, currency_code AS currency_from, hops, rate,
    rate * sum(amount) AS amount_total, count(*) AS cnt_transactions
FROM valid LEFT JOIN best USING (day, currency_code)
WHERE day IS NOT NULL
GROUP BY day, currency_code, hops, rate
