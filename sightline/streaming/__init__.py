"""Structured Streaming jobs over folders of Parquet files.

Each job processes the available data and stops, or keeps running if ``interval`` is set. Jobs use arrival
order rather than event time, so late data is never dropped. On restart, they resume from their checkpoint
without losing or duplicating rows.
"""
