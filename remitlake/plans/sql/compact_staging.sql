SELECT *, count(*) AS copies FROM stg_transactions GROUP BY ALL
