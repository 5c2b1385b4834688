"""Jobs: each reads the warehouse's tables from a root folder and returns a DataFrame."""
