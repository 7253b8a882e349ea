"""Readers and writers: posting tables, CSV exports and JSON records."""
