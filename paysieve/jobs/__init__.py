"""Batch jobs. Each takes DataFrames, writes its tables to a `TableStore` and returns its main result."""
