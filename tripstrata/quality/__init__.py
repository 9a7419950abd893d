"""Data quality reports on source deliveries, cleaning results and remaining check failures."""
