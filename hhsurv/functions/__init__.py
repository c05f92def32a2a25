"""Column expressions and aggregates built from Spark's native functions."""
