"""Column functions for time conversion, identifiers and text forms."""
