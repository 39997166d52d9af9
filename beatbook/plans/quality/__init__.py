"""Data quality checks for input issues that would silently distort the reports."""
