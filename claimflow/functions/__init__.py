"""Column functions: JSON decoding, text preparation, verdicts and formatting."""
