"""The count guard that decides whether a load may purge its staging data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PURGED = "purged"
COUNT_MISMATCH = "count_mismatch"
UNVERIFIED = "unverified"


def reconcile_outcome(staging_count, target_before, target_after) -> Column:
    """'unverified' if any count is NULL; 'purged' if the target grew by exactly
    the staged rows; otherwise 'count_mismatch'. Only counts are compared."""
    s, b, a = (F.col(x) if isinstance(x, str) else x for x in (staging_count, target_before, target_after))
    return (
        F.when(s.isNull() | b.isNull() | a.isNull(), F.lit(UNVERIFIED))
        .when(a - b == s, F.lit(PURGED))
        .otherwise(F.lit(COUNT_MISMATCH))
    )


def reconcile_value(staging_count, target_before, target_after) -> str:
    """The same decision for counts already on the driver."""
    if staging_count is None or target_before is None or target_after is None:
        return UNVERIFIED
    return PURGED if target_after - target_before == staging_count else COUNT_MISMATCH
