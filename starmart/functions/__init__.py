"""Column rules built from Spark's built-in functions."""
