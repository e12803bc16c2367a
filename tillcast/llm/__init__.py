"""Text corpus preparation for language model training: filtering, deduplication, scoring, formatting and packing.

Operators take and return DataFrames. Unless documented otherwise, they preserve input columns and add their own,
overwriting any with the same name. Nothing else in the library depends on this package.
"""
