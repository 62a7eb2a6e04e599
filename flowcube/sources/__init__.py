"""Readers and writers: declared-schema table scans, CSV exchange and the saved cube."""
