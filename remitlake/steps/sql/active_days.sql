SELECT DISTINCT day, currency_code FROM dated
