"""General operators over time-series DataFrames, reused by the reports."""
