"""DataFrame transformations and fitting routines. They take DataFrames, never input or output paths."""
