"""Spark jobs that build, repair and audit a daily summary of cab trips, and analyse job lineage."""
