"""Readers and writers for data lake files."""
