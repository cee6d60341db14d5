"""Sources and sinks: parquet tables and message topics."""
