"""DataFrame transformations designed to handle skewed keys."""
