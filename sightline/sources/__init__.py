"""Readers and writers for warehouse tables, CSV files, extracts and service state."""
