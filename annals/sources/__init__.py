"""Reading the declared inputs, and reading and writing stored tables and CSV files."""
