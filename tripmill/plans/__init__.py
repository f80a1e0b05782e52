"""Batch jobs that write tables: rebuilds, backfills, refreshes, loads and corrections."""
