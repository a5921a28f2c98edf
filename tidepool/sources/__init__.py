"""Readers and writers for keyed record logs and tables."""
