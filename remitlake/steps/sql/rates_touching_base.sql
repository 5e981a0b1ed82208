FROM stg_currencies r SEMI JOIN base_codes b
    ON b.currency_code IN (r.currency_code, r.currency_code_with)
