"""Readers and writers for raw record files."""
