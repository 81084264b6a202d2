"""Configuration for the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from sightline.operators.grants import Label

TENANT = "main"
DIRECTORY_NAME = "corp"
SYNC_ACCOUNT = "sync.bot@example.com"
VARIABLE = "var_reach"

LABELS = (
    Label("territory", "territory"),
    Label("product_line", "product_line"),
    Label("team", "team", over="share", to="record"),
)

# Minimum similarity between two users' record sets required to suggest a group.
GROUP_SIMILARITY = 0.2

FULL_EXTRACT_AT = datetime(2024, 4, 9, tzinfo=UTC)
INCREMENTAL_EXTRACT_AT = datetime(2024, 3, 25, tzinfo=UTC)
FIRST_BACKFILL_RUN = datetime(2024, 1, 2, tzinfo=UTC)
LAST_BACKFILL_RUN = datetime(2024, 4, 1, tzinfo=UTC)
REPLICA_STARTED_AT = datetime(2024, 2, 1, tzinfo=UTC)
VISIBILITY_STORED_AT = datetime(2024, 3, 1, tzinfo=UTC)

DEALS_MANIFEST = """{"columns": [
    {"source": "Id", "target": "deal_id", "type": "string", "required": true},
    {"source": "Amount", "target": "amount", "type": "decimal(14,2)"},
    {"source": "CloseDate", "target": "close_date", "type": "date"},
    {"source": "Seats", "target": "seats", "type": "int", "pattern": "[0-9]{1,9}"},
    {"source": "IsWon", "target": "is_won", "type": "boolean"}
]}"""
