"""Readers and writers for review files, stored tables and saved models."""
