"""Operators that take and return DataFrames or a stored index."""
