"""Contract-driven PySpark data quality checks for feeds published as full snapshots."""
