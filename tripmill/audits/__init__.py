"""Data quality checks for trips, the mart and run history. They report findings without modifying data."""
