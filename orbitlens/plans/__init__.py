"""Jobs: each reads its tables from a landing folder and returns a DataFrame."""
