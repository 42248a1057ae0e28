"""Data quality checks for source issues that cleaning would mask."""
