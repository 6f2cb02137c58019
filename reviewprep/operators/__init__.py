"""DataFrame-to-DataFrame operators of the preprocessing pipeline."""
