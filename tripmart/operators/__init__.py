"""DataFrame operators of the warehouse: each takes and returns DataFrames."""
