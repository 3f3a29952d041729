"""Readers and writers for input tables, the warehouse, persisted state and CSV exports."""
