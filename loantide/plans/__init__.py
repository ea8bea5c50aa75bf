"""DataFrame transformations that do not write to any table."""
