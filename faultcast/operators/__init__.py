"""DataFrame transformations, from raw samples to alerts. Operators do not take file paths."""
