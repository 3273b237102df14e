"""DataFrame-to-DataFrame transformations. These write only intermediate results."""
