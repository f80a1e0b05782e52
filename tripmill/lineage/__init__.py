"""Validation, dependency, ordering and impact analysis for job and DAG manifest tables."""
