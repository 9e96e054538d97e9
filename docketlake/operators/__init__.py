"""Storage-agnostic transformations that take and return DataFrames."""
