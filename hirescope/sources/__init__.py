"""Readers and writers: the posting tables, delivered CSV files and snapshots."""
