"""Column-level functions: text cleaning, time, numeric parsing and rounding."""
