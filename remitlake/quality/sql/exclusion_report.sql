SELECT
    day,
    currency_code,
    CASE
        WHEN status IS DISTINCT FROM 'done' THEN 'not_done'
        WHEN NOT sender_ok THEN 'bad_sender'
        WHEN NOT receiver_ok THEN 'bad_receiver'
        WHEN day IS NULL THEN 'undated'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN day_rate IS NOT NULL OR base.currency_code IS NOT NULL THEN 'converted'
        ELSE 'no_rate'
    END AS outcome,
    count(*) AS row_count,
    sum(abs(amount)) AS local_amount
FROM staged
LEFT JOIN daily_rates USING (day, currency_code)
LEFT JOIN base_codes base USING (currency_code)
GROUP BY ALL
