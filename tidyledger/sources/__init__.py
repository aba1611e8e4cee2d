"""Sources and sinks: raw export files, and stored Parquet tables."""
