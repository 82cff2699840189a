"""Writers: the offset-clustered log layout and Kafka sink helpers."""
