"""Data sources and sinks: topics, export files, committed tables and relational databases."""
