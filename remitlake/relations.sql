-- Relations shared by the DuckDB statements in the sql folders. They state the business rules as
-- plainly as SQL allows, without regard to cost, and the tests compare each job with its statement.
WITH
staged AS (
    SELECT
        *,
        CAST(transaction_dt AS DATE) AS day,
        coalesce(regexp_full_match(account_number_from, ' *\+?[0-9]*\.?[0-9]* *')
            AND regexp_matches(account_number_from, '[1-9]'), false) AS sender_ok,
        coalesce(regexp_full_match(account_number_to, ' *\+?[0-9]*\.?[0-9]* *')
            AND regexp_matches(account_number_to, '[1-9]'), false) AS receiver_ok,
        CASE WHEN status = 'queued' THEN 0 WHEN status = 'processing' THEN 1
            WHEN status IS NULL THEN 2 ELSE 3 END AS status_rank
    FROM stg_transactions
),
valid_as_staged AS (
    SELECT * EXCLUDE (day, sender_ok, receiver_ok, status_rank)
    FROM staged
    WHERE status = 'done' AND sender_ok AND receiver_ok
),
valid AS (
    SELECT
        *,
        account_number_from AS sender,
        account_number_to AS receiver,
        CAST(transaction_dt AS DATE) AS day,
        CAST(date_trunc('week', transaction_dt) AS DATE) AS week,
        CAST(date_trunc('month', transaction_dt) AS DATE) AS month
    FROM valid_as_staged
),
calendar AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM valid
),
base_codes AS (
    SELECT DISTINCT currency_code FROM valid WHERE country = 'usa' AND currency_code IS NOT NULL
),
quotes AS (
    SELECT currency_code, currency_code_with, date_update, currency_code_div AS rate,
        CAST(date_update AS DATE) AS day
    FROM stg_currencies
),
daily_rates AS (
    SELECT day, currency_code, rate AS day_rate
    FROM quotes
    WHERE currency_code_with IN (FROM base_codes)
    QUALIFY row_number() OVER (
        PARTITION BY day, currency_code
        ORDER BY date_update DESC, currency_code_with DESC, rate DESC NULLS LAST) = 1
),
converted AS (
    SELECT
        valid.*,
        coalesce(currency_code IN (FROM base_codes), false) AS is_base,
        day_rate
    FROM valid LEFT JOIN daily_rates USING (day, currency_code)
),
priced AS (
    SELECT *, if(is_base, 1, day_rate) AS rate, amount * rate AS dollars, abs(dollars) AS size
    FROM converted
),
dated AS (FROM priced WHERE day IS NOT NULL),
metrics AS (
    SELECT
        day AS date_update,
        currency_code AS currency_from,
        sum(dollars) AS amount_total,
        count(*) AS cnt_transactions,
        floor(100 * count(*) / count(DISTINCT sender) + 0.5) / 100 AS avg_transactions_per_account,
        count(DISTINCT sender) AS cnt_accounts_make_transactions
    FROM dated
    GROUP BY day, currency_code
),
metrics_per_quote AS (
    SELECT
        t.day AS date_update,
        t.currency_code AS currency_from,
        sum(t.amount * if(t.is_base, 1, q.rate)) AS amount_total,
        count(*) AS cnt_transactions,
        floor(100 * count(*) / count(DISTINCT sender) + 0.5) / 100 AS avg_transactions_per_account,
        count(DISTINCT sender) AS cnt_accounts_make_transactions
    FROM dated t
    LEFT JOIN (
        FROM quotes SEMI JOIN base_codes b
            ON b.currency_code IN (quotes.currency_code, quotes.currency_code_with)
    ) q USING (day, currency_code)
    GROUP BY t.day, t.currency_code
),
file_lines AS (
    SELECT 'rates' AS dataset, * FROM rate_lines
    UNION ALL BY NAME
    SELECT 'transactions' AS dataset, * FROM transaction_lines
),
records AS (
    SELECT
        * EXCLUDE (content),
        line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
        CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN
            list_transform(
                regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), ''))
        END AS f
    FROM (
        SELECT *, if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS content
        FROM file_lines
    )
),
typed_records AS (
    SELECT
        *,
        if(dataset = 'rates', f[4], f[8]) AS number_text,
        if(dataset = 'rates', f[3], f[9]) AS time_text,
        CASE WHEN regexp_full_match(number_text,
            '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(number_text AS DOUBLE)) THEN try_cast(number_text AS DOUBLE)
        END AS number,
        CASE WHEN regexp_full_match(time_text,
            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            AND time_text >= '0001' THEN try_cast(time_text AS TIMESTAMP)
        END AS time
    FROM records
),
checked_lines AS (
    SELECT
        *,
        CASE
            WHEN len(f) IS DISTINCT FROM if(dataset = 'rates', 4, 9) THEN 'field_count'
            WHEN time_text IS NULL OR (dataset <> 'rates' AND f[1] IS NULL) THEN 'missing_value'
            WHEN list_bool_or(list_transform(
                if(dataset = 'rates', [3, 3], [100, 20, 20, 3, 40, 12, 20]),
                lambda width, i: length(f[i]) > width)) THEN 'too_long'
            WHEN number_text IS NOT NULL AND number IS NULL THEN 'bad_number'
            WHEN time IS NULL THEN 'bad_time'
        END AS reason
    FROM typed_records
    WHERE is_data
),
delivered_rates AS (
    SELECT delivery_date, f[1] AS currency_code, f[2] AS currency_code_with, time AS date_update,
        number AS currency_code_div
    FROM checked_lines
    WHERE dataset = 'rates' AND reason IS NULL
),
delivered_transactions AS (
    SELECT delivery_date, object_key, line_no, f[1] AS operation_id, f[2] AS account_number_from,
        f[3] AS account_number_to, f[4] AS currency_code, f[5] AS country, f[6] AS status,
        f[7] AS transaction_type, number AS amount, time AS transaction_dt
    FROM checked_lines
    WHERE dataset = 'transactions' AND reason IS NULL
),
loaded_rates AS (
    FROM delivered_rates d
    WHERE date_update > coalesce(
        (SELECT max(date_update) FROM delivered_rates e WHERE e.delivery_date < d.delivery_date),
        '-infinity')
),
loaded_transactions AS (
    SELECT * EXCLUDE (object_key, line_no)
    FROM delivered_transactions d
    WHERE transaction_dt > coalesce(
        (SELECT max(transaction_dt) FROM delivered_transactions e
         WHERE e.delivery_date < d.delivery_date),
        '-infinity')
),
message_objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM topic_messages
),
accepted_messages AS (
    SELECT * EXCLUDE (j)
    FROM (
        SELECT
            msg_partition, msg_offset, received_at,
            j ->> 'operation_id' AS operation_id,
            j ->> 'account_number_from' AS account_number_from,
            j ->> 'account_number_to' AS account_number_to,
            j ->> 'currency_code' AS currency_code,
            j ->> 'country' AS country,
            j ->> 'status' AS status,
            j ->> 'transaction_type' AS transaction_type,
            try_cast(j ->> 'amount' AS DOUBLE) AS amount,
            try_cast(j ->> 'transaction_dt' AS TIMESTAMP) AS transaction_dt,
            j
        FROM message_objects
    )
    WHERE length(operation_id) BETWEEN 1 AND 100
        AND greatest(0, length(account_number_from) - 20, length(account_number_to) - 20,
            length(currency_code) - 3, length(country) - 40, length(status) - 12,
            length(transaction_type) - 20) = 0
        AND coalesce(json_type(j, 'amount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(isfinite(amount), true)
        AND transaction_dt IS NOT NULL
        AND regexp_full_match(j ->> 'transaction_dt',
            '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
)
