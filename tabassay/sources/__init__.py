"""Reading tables and raw CSV files, and writing results."""
