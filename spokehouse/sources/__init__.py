"""Readers for the given tables and for delivered CSV lines."""
