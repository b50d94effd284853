"""Data sources and sinks: catalog tables, Parquet archives, Kafka and JDBC."""
