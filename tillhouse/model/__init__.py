"""Definitions of all tables, which drive ingestion, validation, storage and the data dictionary."""
