"""Read-only reports on valid trips."""
