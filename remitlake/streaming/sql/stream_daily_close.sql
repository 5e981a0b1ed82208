WITH booked AS (
    SELECT *, CAST(transaction_dt AS DATE) AS day, received_at >= day + INTERVAL 26 HOUR AS late
    FROM accepted_messages
    WHERE status = 'done'
        AND regexp_full_match(COLUMNS('account_number'), ' *\+?[0-9]*\.?[0-9]* *')
        AND regexp_matches(COLUMNS('account_number'), '[1-9]')
)
SELECT day, currency_code,
    count(*) FILTER (NOT late) AS closed_rows,
    coalesce(sum(amount) FILTER (NOT late), 0) AS closed_amount,
    count(*) FILTER (late) AS late_rows, coalesce(sum(amount) FILTER (late), 0) AS late_amount
FROM booked
GROUP BY ALL
