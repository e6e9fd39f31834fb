"""Batch jobs that take DataFrames, run checks and write their outputs to a workspace."""
