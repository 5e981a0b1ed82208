SELECT day, currency_code, sender, amount FROM valid
