"""Data quality reports to review before using the inputs downstream."""
