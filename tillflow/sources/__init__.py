"""Data sources and sinks: directories, message topics, stored tables and SQL databases."""
