"""Column expressions for string parsing, severity labels, dates and geospatial calculations."""
