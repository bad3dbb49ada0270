"""Data inspection queries: individual filters, type conversions, counts and previews."""
