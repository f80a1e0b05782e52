"""Structured Streaming jobs that keep the trip tables and marts up to date."""
