"""Where data goes: committed Parquet tables, named tables and CSV files."""
