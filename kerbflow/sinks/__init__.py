"""Writers for Parquet tables, keyed serving tables and text reports."""
