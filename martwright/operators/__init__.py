"""DataFrame transformations and table merge operations."""
