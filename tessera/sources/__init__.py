"""Sources and sinks: Parquet tables, CSV, JDBC, JSON documents, topics and
object listings."""
