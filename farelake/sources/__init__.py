"""Data sources and sinks: CSV exports, the topic, the lake, the warehouse and JDBC."""
