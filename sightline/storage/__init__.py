"""Shared storage utilities: marker files, file listings, scratch tables and atomic state snapshots."""
