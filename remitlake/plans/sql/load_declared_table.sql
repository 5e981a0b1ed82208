WITH accepted AS (
    SELECT delivery_date, time AS booked_at, f[1] AS payment_id, f[6] AS state, f[7] AS kind,
        number AS amount, f[4] AS currency, try_cast(f[2] AS BIGINT) AS payer,
        try_cast(f[3] AS BIGINT) AS payee, f[5] AS service, CAST(NULL AS VARCHAR) AS memo
    FROM checked_lines
    WHERE dataset = 'transactions' AND len(f) = 9 AND time IS NOT NULL
        AND length(f[1]) <= 36 AND coalesce(length(f[4]), 0) <= 3
        AND (number_text IS NULL OR number IS NOT NULL)
        AND regexp_full_match(f[2], '[+-]?[0-9]+') AND payer IS NOT NULL
        AND (f[3] IS NULL OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND payee IS NOT NULL))
)
SELECT * EXCLUDE (delivery_date)
FROM accepted d
WHERE booked_at > coalesce(
    (SELECT max(booked_at) FROM accepted e WHERE e.delivery_date < d.delivery_date), '-infinity')
