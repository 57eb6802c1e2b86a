"""Table locations, declared-schema readers, snapshots and writers."""

from stageflow.sources.tables import (
    LeadTables,
    Snapshot,
    append,
    files_since,
    read_documents,
    read_staging,
    read_target,
    stored_schema,
    take_snapshot,
)

__all__ = [
    "LeadTables",
    "Snapshot",
    "append",
    "files_since",
    "read_documents",
    "read_staging",
    "read_target",
    "stored_schema",
    "take_snapshot",
]
