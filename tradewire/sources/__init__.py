"""Sources: the landing table, bare text, the Kafka topic and the archive read-back."""
