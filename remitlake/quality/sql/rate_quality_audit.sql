WITH daily AS (
    SELECT day, currency_code, currency_code_with, count(*) AS quotes,
        first(rate ORDER BY date_update DESC, rate DESC NULLS LAST) AS rate
    FROM quotes
    WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL
    GROUP BY ALL
),
ratios AS (
    SELECT a.*,
        a.rate / nullif(lag(a.rate) OVER (
            PARTITION BY a.currency_code, a.currency_code_with ORDER BY a.day), 0) AS step_ratio,
        a.rate * b.rate AS round_trip
    FROM daily a LEFT JOIN daily b
        ON a.day = b.day AND a.currency_code = b.currency_code_with
        AND a.currency_code_with = b.currency_code
)
SELECT *,
    coalesce(rate IS NULL OR rate <= 0 OR least(step_ratio, round_trip) < 0.9
        OR greatest(step_ratio, round_trip) > 1.1, false) AS is_suspect,
    (SELECT count(*) FROM valid v WHERE v.day = r.day AND v.currency_code = r.currency_code)
        AS exposed_rows
FROM ratios r
