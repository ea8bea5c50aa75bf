"""Data sources and sinks: files, tables, an HTTP API, Kafka and JDBC."""
