"""Backfill a lead column from the latest value of a lookup table.

Each lead is matched to the document index on its PDF path, exactly: case,
blanks and NUL characters count, and a NULL path never matches. The index is
first reduced to one row per path (greatest non-NULL date), so the join is
many-to-one and never multiplies leads. That reduction is a hash aggregate
with a map-side partial step, so a path with millions of uploads costs one
partial row per task. The join strategy is left to Catalyst and adaptive
execution: a small reduced index is broadcast from measured sizes, a large
one is joined by shuffle.

A path cited by a large share of the leads, and leads without a path, are
split over tasks by adaptive execution (`spark.sql.adaptive.skewJoin`). It can
only split sides that are shuffled for the join, so the reduced index gets a
fresh key: otherwise its aggregation would already serve as its side's shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions.dates import RunClock, clamp_future, is_future

COPIED = "copied"
CLAMPED = "clamped"
NULLED = "nulled"
UNMATCHED = "unmatched"

_KEY = "_bf_key"
_LATEST = "_bf_latest"
_HIT = "_bf_hit"


def latest_per_key(df: DataFrame, key: str, value: str, out: str = "latest") -> DataFrame:
    """One row per distinct key (NULL key included) with the greatest non-NULL value."""
    return df.groupBy(key).agg(F.max(value).alias(out))


def fresh_key(key: str) -> Column:
    """The same values as a new column, whose rows Spark shuffles for a join
    even if an aggregation has grouped them by the old one."""
    return F.concat(F.col(key), F.lit(""))


def _lookup(documents: DataFrame, lookup_key: str, value: str) -> DataFrame:
    return (
        documents.where(F.col(lookup_key).isNotNull())
        .groupBy(F.col(lookup_key).alias(_KEY))
        .agg(F.max(value).alias(_LATEST))
        .withColumns({_KEY: fresh_key(_KEY), _HIT: F.lit(True)})
    )


def attach_latest(
    leads: DataFrame,
    documents: DataFrame,
    *,
    key: Column | str = "pdf_url",
    lookup_key: str = "uploaded_gcs_path",
    value: str = "pdf_date",
    restrict_lookup: bool = False,
) -> DataFrame:
    """Leads with two helper columns: `_bf_hit` (TRUE when matched, else NULL)
    and `_bf_latest` (the path's greatest date). Use the column helpers below
    on the result and drop the helpers with `drop_helpers`.

    With `restrict_lookup` the index is first semi-joined with the leads'
    distinct keys, so only uploads of cited paths are aggregated. That pays
    off when the leads are a small slice, such as one streaming micro-batch,
    whose distinct keys Spark can broadcast into the index scan.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    if restrict_lookup:
        cited = leads.select(key_col.alias("_bf_cited")).where(F.col("_bf_cited").isNotNull()).distinct()
        documents = documents.join(cited, F.col(lookup_key) == F.col("_bf_cited"), "left_semi")
    lookup = _lookup(documents, lookup_key, value)
    return leads.join(lookup, key_col == F.col(_KEY), "left").drop(_KEY)


def matched() -> Column:
    return F.col(_HIT).isNotNull()


def backfilled_value(old: Column | str, clock: RunClock) -> Column:
    """The new value: unmatched rows keep `old`; matched rows take the clamped
    latest date, which is NULL when every date of the path is NULL."""
    old_col = F.col(old) if isinstance(old, str) else old
    return F.when(matched(), clamp_future(F.col(_LATEST), clock)).otherwise(old_col)


def outcome(clock: RunClock) -> Column:
    """copied, clamped, nulled or unmatched, per lead."""
    latest = F.col(_LATEST)
    return (
        F.when(~matched(), F.lit(UNMATCHED))
        .when(latest.isNull(), F.lit(NULLED))
        .when(is_future(latest, clock), F.lit(CLAMPED))
        .otherwise(F.lit(COPIED))
    )


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(_LATEST, _HIT)


def backfill(
    leads: DataFrame,
    documents: DataFrame,
    clock: RunClock,
    *,
    column: str = "meeting_date",
    key: str = "pdf_url",
    lookup_key: str = "uploaded_gcs_path",
    value: str = "pdf_date",
    old_column: str | None = None,
    outcome_column: str | None = None,
    restrict_lookup: bool = False,
) -> DataFrame:
    """Replace `column` of every lead with the clamped latest document date of
    its path; leads without a matching path keep their value.

    A match can erase a date: when every date of the path is NULL the new value
    is NULL. The greatest date is taken before the clamp, so one far-future
    upload makes the whole path clamp to the start of the run's day.
    Optionally keeps the old value and the per-row outcome as extra columns.
    The row count and column order of `leads` are kept. `restrict_lookup` is
    passed to `attach_latest`.
    """
    joined = attach_latest(
        leads,
        documents,
        key=key,
        lookup_key=lookup_key,
        value=value,
        restrict_lookup=restrict_lookup,
    )
    extra = {}
    if old_column:
        extra[old_column] = F.col(column)
    if outcome_column:
        extra[outcome_column] = outcome(clock)
    if extra:
        joined = joined.withColumns(extra)
    return drop_helpers(joined.withColumn(column, backfilled_value(column, clock)))


def rows_where(condition: Column, rows: str) -> Column:
    """How many rows meet a condition, where each one stands for `rows` equal ones."""
    return F.coalesce(F.sum(F.when(condition, F.col(rows))), F.lit(0))


def outcome_counts(leads_with_outcome: DataFrame, *group, outcome_column: str = "outcome", rows: str) -> DataFrame:
    """Counts of the four outcomes and their sum, overall or per group. Each row
    stands for as many leads as its column `rows` says."""
    o = F.col(outcome_column)
    aggs = [rows_where(o == F.lit(name), rows).alias(name) for name in (COPIED, CLAMPED, NULLED, UNMATCHED)]
    aggs.append(rows_where(F.lit(True), rows).alias("staging_rows"))
    if group:
        return leads_with_outcome.groupBy(*group).agg(*aggs)
    return leads_with_outcome.agg(*aggs)
