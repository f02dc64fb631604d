"""Profiling operators over DataFrames: frequencies, summaries, inference, overviews, sketches."""
