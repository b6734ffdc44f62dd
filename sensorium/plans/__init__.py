"""End-user jobs, each a function of input DataFrames returning a DataFrame."""
