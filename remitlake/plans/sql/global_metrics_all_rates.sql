FROM metrics_per_quote
