FROM stg_currencies WHERE greatest(0, length(currency_code), length(currency_code_with)) <= 3
