"""Graph, ranking and evaluation operators, each a function from DataFrames to a DataFrame."""
