"""Sources and sinks: parquet tables, CSV folders and output writers."""
