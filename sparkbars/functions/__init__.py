"""Column expressions for arithmetic, parsing, formatting and time, using only Spark built-in functions."""
