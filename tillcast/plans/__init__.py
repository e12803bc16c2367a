"""End-to-end jobs that compose operators to turn input data into published tables."""
