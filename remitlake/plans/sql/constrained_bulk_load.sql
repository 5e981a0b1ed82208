WITH judged AS (
    SELECT * REPLACE (CASE
        WHEN len(f) IS DISTINCT FROM 9 THEN 'field_count'
        WHEN f[1] IS NULL THEN 'missing_value'
        WHEN list_bool_or(list_transform([100, 20, 20, 3, 40, 12, 20],
            lambda width, i: length(f[i]) > width)) THEN 'too_long'
        WHEN number_text IS NOT NULL AND number IS NULL THEN 'bad_number'
        WHEN time_text IS NOT NULL AND time IS NULL THEN 'bad_time'
    END AS reason)
    FROM checked_lines
    WHERE dataset = 'transactions'
)
SELECT f[1] AS operation_id, f[2] AS account_number_from, f[3] AS account_number_to,
    f[4] AS currency_code, f[5] AS country, f[6] AS status, f[7] AS transaction_type,
    number AS amount, time AS transaction_dt
FROM judged
WHERE reason IS NULL
UNION ALL BY NAME
SELECT reason, line_text FROM judged WHERE reason IS NOT NULL
