"""Data quality checks for store integrity, freshness and upstream schema drift."""
