"""Column expressions. All except the MinHash keys use only built-in Spark functions."""
