"""Structured Streaming jobs for incoming sales lines and files."""
