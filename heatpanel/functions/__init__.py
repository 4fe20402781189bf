"""Column -> Column helpers: lenient parsing, rounding, bands."""
