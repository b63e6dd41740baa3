"""Graph operators. Each takes a graph or DataFrames and returns DataFrames."""
