"""Readers and writers for input feeds, stored tables, CSV files, databases and streams."""
