"""DataFrame-to-DataFrame transformations. They only write intermediate results to scratch storage."""
