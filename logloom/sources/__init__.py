"""Readers: explicit-schema Parquet tables (batch and stream), log selection, Kafka options, JDBC increments, template documents."""
