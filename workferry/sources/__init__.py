"""Readers and writers for tables, databases, CSV, named files and state persisted between runs."""
