WITH counted AS (
    SELECT operation_id, status, transaction_dt, count(msg_offset) AS topic_rows,
        count(*) - count(msg_offset) AS staged_rows
    FROM (FROM accepted_messages UNION ALL BY NAME FROM stg_transactions)
    WHERE transaction_dt >= (SELECT min(transaction_dt) FROM accepted_messages)
        AND transaction_dt <= (SELECT max(transaction_dt) FROM stg_transactions)
    GROUP BY ALL
)
SELECT *, CASE WHEN staged_rows = 0 THEN 'not_staged' WHEN topic_rows = 0 THEN 'not_in_topic'
    ELSE 'count_differs' END AS finding
FROM counted
WHERE topic_rows <> staged_rows
