"""Readers and writers for CSV files, retail tables, persisted results and scratch storage."""
