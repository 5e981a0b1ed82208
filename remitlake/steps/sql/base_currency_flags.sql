SELECT * EXCLUDE (sender, receiver, day, week, month, day_rate) FROM converted
