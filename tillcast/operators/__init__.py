"""DataFrame transformations, with one module per type of operation."""
