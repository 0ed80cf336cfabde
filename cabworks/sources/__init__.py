"""Readers and writers: landed files, lookups, layer tables and JDBC."""
