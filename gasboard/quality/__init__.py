"""Data quality checks for the collector, the fetched documents and their reported values."""
