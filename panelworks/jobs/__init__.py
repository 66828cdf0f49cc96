"""End-to-end jobs that take DataFrames and paths. Jobs that write output are safe to interrupt and rerun."""
