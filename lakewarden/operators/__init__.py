"""DataFrame transformations and operations on the live catalog."""
