"""Scalar column expressions: NUL handling, dates and count reconciliation."""

from stageflow.functions.dates import HORIZON_DAYS, RunClock, clamp_future, is_future
from stageflow.functions.reconcile import reconcile_outcome
from stageflow.functions.text import (
    NUL,
    dirty_cell_count,
    dirty_flag,
    has_nul,
    nul_count,
    strip_nul,
)

__all__ = [
    "HORIZON_DAYS",
    "NUL",
    "RunClock",
    "clamp_future",
    "dirty_cell_count",
    "dirty_flag",
    "has_nul",
    "is_future",
    "nul_count",
    "reconcile_outcome",
    "strip_nul",
]
