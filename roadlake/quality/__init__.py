"""Data quality checks for the raw extract, the landing files and the cleaning step."""
