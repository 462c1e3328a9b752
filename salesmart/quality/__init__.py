"""Data quality checks for the source, the lake and the fact table."""
