"""Data quality audits of the delivered files, live feed, exchange rates and staging tables."""
