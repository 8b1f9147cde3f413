"""Declared schemas, table readers and writers, and the JDBC connector."""
