"""Reusable table-level transformations: each takes DataFrames and returns a DataFrame."""
