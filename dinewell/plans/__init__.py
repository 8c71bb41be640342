"""Jobs: each function reads the raw input tables from a folder and returns a DataFrame."""
