"""Statistical models of fares, durations, tips and demand."""
