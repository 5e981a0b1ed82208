SELECT date_update, currency_from, m.amount_total, m.cnt_transactions,
    q.amount_total AS per_quote_total, q.cnt_transactions AS per_quote_count,
    coalesce(q.amount_total, 0) - coalesce(m.amount_total, 0) AS overstated_by
FROM metrics m JOIN metrics_per_quote q USING (date_update, currency_from)
WHERE q.cnt_transactions > m.cnt_transactions
