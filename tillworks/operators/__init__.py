"""DataFrame transformations. Operators do not accept file paths."""
