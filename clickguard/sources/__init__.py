"""Sources of raw records: Kafka topics, spool files and stored record tables."""
