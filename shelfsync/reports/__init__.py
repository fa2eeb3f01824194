"""Read-only reports on data quality, consistency, job health, demand and supply."""
