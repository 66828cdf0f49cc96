"""Column expressions and related constants. Nothing in this package triggers a Spark job."""
