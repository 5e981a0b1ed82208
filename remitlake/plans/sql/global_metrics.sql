FROM metrics
