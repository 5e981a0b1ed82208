SELECT account, rtrim(trim(CAST(CAST(account AS DECIMAL(38, 18)) AS VARCHAR), '0'), '.') AS number
FROM (
    SELECT account_number_from AS account FROM staged WHERE sender_ok
    UNION
    SELECT account_number_to FROM staged WHERE receiver_ok
)
