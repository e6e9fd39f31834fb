"""Column expressions. Nothing here reads data or runs a job."""
