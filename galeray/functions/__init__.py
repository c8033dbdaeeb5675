"""Column expressions: parsing, calendar arithmetic, error metrics and feature names."""
