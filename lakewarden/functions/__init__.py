"""Column expressions: SQL quoting, delimited text, type casting, JSON and properties."""
