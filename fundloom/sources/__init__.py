"""Readers and writers for raw datasets, landed files, cleaned outputs and stored tables."""
