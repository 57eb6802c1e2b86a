"""Shared pieces of the named reports: the pinned report instant, table loading
and combining one-row aggregates."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import RunClock
from stageflow.sources.tables import LeadTables, read_documents, read_staging, read_target

# Reports are evaluated at a pinned instant so that reruns over the same tables
# agree. It is the close of the staging window the lead tables cover; pass
# `as_of` to evaluate a report at another instant.
REPORT_AS_OF = datetime(2025, 6, 30, 12, 0, 0, tzinfo=timezone.utc)


def report_clock(as_of: datetime | None = None) -> RunClock:
    return RunClock(as_of or REPORT_AS_OF)


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_staging(spark, LeadTables.in_folder(tables_dir).staging)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_documents(spark, LeadTables.in_folder(tables_dir).documents)


def target(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_target(spark, LeadTables.in_folder(tables_dir).target)


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row.

    Each frame contributes its own columns; the frames are stacked with NULLs
    elsewhere and folded with max, so no join is needed.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
