"""Readers and writers for extracts, operational databases, change logs and persisted tables."""
