"""Sources, sinks and catalog definitions: Parquet tables, header CSV files, DDL."""
