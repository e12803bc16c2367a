"""Numerical models that run inside a task on the daily data of one category or training window."""
