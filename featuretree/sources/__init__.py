"""Readers and writers: raw tables, CSV files and catalog tables."""
