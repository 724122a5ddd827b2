"""DataFrame operators: each takes DataFrames and column roles and returns a lazy DataFrame."""
