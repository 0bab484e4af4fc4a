"""Sources and sinks: feed files, Parquet tables and relational databases."""
