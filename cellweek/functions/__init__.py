"""Column expressions for parsing and computing strings, timestamps, coordinates and ratios."""
