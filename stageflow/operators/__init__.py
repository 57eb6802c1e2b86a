"""DataFrame-to-DataFrame operators of the lead promotion."""

from stageflow.operators.backfill import backfill, latest_per_key, outcome_counts
from stageflow.operators.compare import copy_differences
from stageflow.operators.conform import SchemaMismatch, check_schema, conform, require_schema
from stageflow.operators.profile import key_overlap, repeat_profile, repeated_keys, row_count
from stageflow.operators.quality import audit, audit_total, dirty_by, dirty_rows, nul_cells, scrub

__all__ = [
    "SchemaMismatch",
    "audit",
    "audit_total",
    "backfill",
    "check_schema",
    "conform",
    "copy_differences",
    "dirty_by",
    "dirty_rows",
    "key_overlap",
    "latest_per_key",
    "nul_cells",
    "outcome_counts",
    "repeat_profile",
    "repeated_keys",
    "require_schema",
    "row_count",
    "scrub",
]
