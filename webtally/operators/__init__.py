"""DataFrame operators: each takes and returns DataFrames, for batch and streaming use."""
