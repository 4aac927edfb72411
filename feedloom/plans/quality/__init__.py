"""Data quality checks and cleansing."""
