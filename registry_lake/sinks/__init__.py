"""Writers for Parquet tables and Latin-1 text exports."""
