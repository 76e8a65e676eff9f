"""Batch jobs. Each takes DataFrames and writes its outputs to a store in a single commit."""
