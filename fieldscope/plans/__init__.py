"""Composed plans: reports, profiles, feed profiling, jobs, request queue, incremental state."""
