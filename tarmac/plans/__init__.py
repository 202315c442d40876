"""Complete analyses: each function maps input DataFrames to a result DataFrame."""
