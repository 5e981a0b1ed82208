SELECT * EXCLUDE (sender, receiver, day, week, month, day_rate, dollars, size),
    dollars AS amount_usd
FROM priced
