"""DataFrame-to-DataFrame transformations, independent of input and output paths."""
