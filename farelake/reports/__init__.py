"""Reports on staging, fact and lake data. Each takes DataFrames and returns a DataFrame."""
