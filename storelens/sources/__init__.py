"""Readers and writers: staging tables, raw files, JDBC, table sinks, profiles."""
