"""Batch transformations from DataFrames to DataFrames."""
