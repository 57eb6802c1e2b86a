"""Counts and profiles of the staging backlog and the curated table, the
backlog status check and the staging schema check."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.operators.conform import check_schema
from stageflow.operators.profile import key_overlap, repeat_profile, repeated_keys, row_count
from stageflow.plans.common import staging, target
from stageflow.schemas import LEAD_SCHEMA
from stageflow.sources.tables import LeadTables, read_staging, stored_schema, take_snapshot


def staging_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of leads waiting in staging, every row counted."""
    return row_count(staging(spark, tables_dir))


STAGING_COUNT_SQL = "SELECT count(*) AS total_leads FROM lead_staging"


def target_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows in the curated table, every row counted."""
    return row_count(target(spark, tables_dir))


TARGET_COUNT_SQL = "SELECT count(*) AS total_leads FROM lead_target"


def staging_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct lead identifiers and rows without one."""
    return repeat_profile(staging(spark, tables_dir), "uuid")


STAGING_REPEATS_SQL = """
SELECT (SELECT count(*) FROM lead_staging) AS staging_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM lead_staging)) AS distinct_rows,
       (SELECT count(DISTINCT uuid) FROM lead_staging) AS distinct_uuids,
       (SELECT count(*) FROM lead_staging WHERE uuid IS NULL) AS null_uuids
"""


def staging_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog per agency as stored, with its oldest and newest arrival."""
    return (
        staging(spark, tables_dir)
        .groupBy("agency_id")
        .agg(
            F.count(F.lit(1)).alias("staging_rows"),
            F.min("staged_at").alias("first_staged_at"),
            F.max("staged_at").alias("last_staged_at"),
        )
    )


STAGING_BY_AGENCY_SQL = """
SELECT agency_id, count(*) AS staging_rows, min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at
FROM lead_staging GROUP BY agency_id
"""


def target_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows, active rows and distinct lead identifiers per agency.

    The distinct count is planned by Spark as an expand over (agency, uuid),
    so a hot agency's identifiers are spread over many tasks.
    """
    return (
        target(spark, tables_dir)
        .groupBy("agency_id")
        .agg(
            F.count(F.lit(1)).alias("target_rows"),
            F.count_if(F.col("is_active")).alias("active_rows"),
            F.countDistinct("uuid").alias("distinct_uuids"),
        )
    )


TARGET_BY_AGENCY_SQL = """
SELECT agency_id, count(*) AS target_rows, count(*) FILTER (WHERE is_active) AS active_rows,
       count(DISTINCT uuid) AS distinct_uuids
FROM lead_target GROUP BY agency_id
"""


def duplicate_leads_in_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead identifiers on several curated rows, with how many differ in content."""
    return repeated_keys(target(spark, tables_dir), "uuid")


DUPLICATE_LEADS_IN_TARGET_SQL = """
SELECT uuid, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_versions
FROM (SELECT *, count(*) AS n FROM lead_target WHERE uuid IS NOT NULL GROUP BY ALL)
GROUP BY uuid HAVING sum(n) >= 2
"""


def batch_overlap_with_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lead identifiers already curated, which a plain append would repeat."""
    return key_overlap(staging(spark, tables_dir), target(spark, tables_dir), "uuid", "staging_rows", "target_rows")


BATCH_OVERLAP_WITH_TARGET_SQL = """
SELECT s.uuid, s.staging_rows, t.target_rows
FROM (SELECT uuid, count(*) AS staging_rows FROM lead_staging WHERE uuid IS NOT NULL GROUP BY uuid) s
JOIN (SELECT uuid, count(*) AS target_rows FROM lead_target WHERE uuid IS NOT NULL GROUP BY uuid) t
  ON s.uuid = t.uuid
"""


def target_distinct_uuids_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct lead identifiers (0.5 % relative
    standard deviation), beside the exact row count; one scan, mergeable
    partial sketches, no shuffle of identifiers."""
    return target(spark, tables_dir).agg(
        F.approx_count_distinct("uuid", rsd=0.005).cast("double").alias("approx_distinct_uuids"),
        F.count(F.lit(1)).alias("total_rows"),
    )


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType(), False),
        T.StructField("total_leads", T.LongType(), True),
        T.StructField("last_check", T.TimestampType(), False),
        T.StructField("message", T.StringType(), True),
    ]
)


def staging_status(spark: SparkSession, staging_path: str) -> DataFrame:
    """One row: 'ready' with the staged row count, or 'error' with the failure
    text when staging cannot be read. Never raises for an unreadable table and
    writes nothing."""
    checked = datetime.now(timezone.utc)
    try:
        total = read_staging(spark, staging_path).count()
        row = ("ready", total, checked, "staging is readable")
    except Exception as exc:
        row = ("error", None, checked, f"staging cannot be read: {exc}".strip())
    return spark.createDataFrame([row], STATUS_SCHEMA)


def backlog_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status check of the staging backlog in a tables folder."""
    return staging_status(spark, LeadTables.in_folder(tables_dir).staging)


def conform_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns and types stored in all staging files against the declared
    20-column schema."""
    found = stored_schema(spark, take_snapshot(spark, LeadTables.in_folder(tables_dir).staging))
    return check_schema(spark, found, LEAD_SCHEMA)
