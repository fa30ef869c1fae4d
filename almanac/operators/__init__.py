"""DataFrame transformations that make up the publishing pipeline."""
