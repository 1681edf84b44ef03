"""Sources and sinks: landed tables, reply documents, snapshots and exports."""

from kartotek.sources.tables import (
    participant_feed,
    read_table,
    registry_changes,
    registry_docs,
    registry_units,
    search_requests,
)

__all__ = [
    "participant_feed",
    "read_table",
    "registry_changes",
    "registry_docs",
    "registry_units",
    "search_requests",
]
