"""Column expressions for typed parsing of raw text, timestamp arithmetic, calendar features and error metrics."""
