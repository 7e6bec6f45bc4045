"""Sources and sinks: declared schemas, Parquet and JDBC readers, writers."""
