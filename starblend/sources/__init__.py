"""Readers and writers for typed tables, raw feeds, prediction files and persisted state."""
