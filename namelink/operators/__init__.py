"""DataFrame-to-DataFrame transformations. None of them accesses the caller's storage."""
