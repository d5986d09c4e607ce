"""Column expressions for UTC time arithmetic, exact rounding, lenient JSON parsing and geospatial distances."""
