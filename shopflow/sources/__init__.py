"""Sources: Parquet tables, customer CSV records and relational databases."""
