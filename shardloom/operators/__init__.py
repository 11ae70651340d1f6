"""DataFrame operators: each takes and returns DataFrames and adds no action
unless its docstring says so."""
