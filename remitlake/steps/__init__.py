"""Individual steps of the daily job, for tracing unexpected results to their source."""
