"""Sources and sinks: Parquet tables with declared schemas, JDBC, ingest jobs."""
