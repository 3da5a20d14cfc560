"""Sources and sinks: Parquet tables, landing directories, the publisher, Kafka and JDBC databases."""
