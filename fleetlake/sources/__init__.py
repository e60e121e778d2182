"""Sources and sinks: the Parquet lake, the message topic, JDBC serving
tables and object-store settings."""
