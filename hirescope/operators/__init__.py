"""DataFrame transforms: cleaning, star schema, integrity, analyses and statistics."""
