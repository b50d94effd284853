"""Read-only analyses. Each takes stored tables as DataFrames and returns a DataFrame."""
