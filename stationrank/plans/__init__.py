"""Jobs of the heat ranking, each a function from input DataFrames to a result DataFrame."""
