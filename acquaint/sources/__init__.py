"""Readers and writers for typed tables, text files and versioned tables."""
