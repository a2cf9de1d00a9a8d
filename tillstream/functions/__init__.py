"""Column functions that take column names. All use built-in Spark expressions, and none fails on malformed input."""
