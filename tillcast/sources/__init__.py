"""Read inputs, persist intermediate results and publish outputs."""
