"""Reports on NUL characters in the lead text columns, and their removal.

Each report is one scan of the table with all counts as aggregates of a
single projection; only the 17 text columns (plus keys where reported) are
read from the files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.text import dirty_cell_count, strip_nul
from stageflow.operators.quality import audit, audit_total, dirty_by, dirty_rows, nul_cells, scrub
from stageflow.plans.common import staging, target
from stageflow.schemas import STAGING_SCHEMA, TEXT_COLUMNS

log = logging.getLogger(__name__)


def _has_nul_sql(c: str) -> str:
    return f"strpos({c}, chr(0)) > 0"


def _dirty_cells_sql(columns=TEXT_COLUMNS) -> str:
    return " + ".join(f"(CASE WHEN {_has_nul_sql(c)} THEN 1 ELSE 0 END)" for c in columns)


def nul_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column of staging, the number of values holding a NUL."""
    return audit(staging(spark, tables_dir))


# One conditional count per text column, named <column>_bad.
NUL_AUDIT_SQL = (
    "SELECT "
    + ",\n       ".join(f"count(*) FILTER (WHERE {_has_nul_sql(c)}) AS {c}_bad" for c in TEXT_COLUMNS)
    + "\nFROM lead_staging"
)


def nul_audit_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same per-column audit over the curated table."""
    return audit(target(spark, tables_dir))


NUL_AUDIT_TARGET_SQL = NUL_AUDIT_SQL.replace("FROM lead_staging", "FROM lead_target")


def nul_audit_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of staged text values holding a NUL, over all 17 columns."""
    return audit_total(staging(spark, tables_dir))


NUL_AUDIT_TOTAL_SQL = f"""
SELECT CAST(coalesce(sum({_dirty_cells_sql()}), 0) AS BIGINT) AS dirty_cells FROM lead_staging
"""


def nul_dirty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged leads with a NUL-bearing value, beside the number of such values."""
    return dirty_rows(staging(spark, tables_dir))


NUL_DIRTY_ROWS_SQL = f"""
SELECT count(*) FILTER (WHERE n > 0) AS dirty_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS dirty_cells
FROM (SELECT {_dirty_cells_sql()} AS n FROM lead_staging)
"""


def nul_audit_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NUL-bearing rows and NUL-bearing values per agency as stored."""
    return dirty_by(staging(spark, tables_dir), "agency_id")


NUL_AUDIT_BY_AGENCY_SQL = f"""
SELECT agency_id, count(*) AS staging_rows, count(*) FILTER (WHERE n > 0) AS dirty_rows,
       CAST(sum(n) AS BIGINT) AS dirty_cells
FROM (SELECT agency_id, {_dirty_cells_sql()} AS n FROM lead_staging)
GROUP BY agency_id
"""


def nul_scrub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging with every NUL removed from the 17 text columns; nothing else changes."""
    return scrub(staging(spark, tables_dir))


NUL_SCRUB_SQL = (
    "SELECT "
    + ", ".join(
        f"replace({f.name}, chr(0), '') AS {f.name}" if f.name in TEXT_COLUMNS else f.name
        for f in STAGING_SCHEMA.fields
    )
    + " FROM lead_staging"
)


def nul_scrub_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit, remove NULs only if any are found, and audit again, in one scan;
    warn in the log if any NUL remains. The scan runs at once, for the warning.

    The re-audit counts over the cleaned values themselves, so a removal that
    missed a NUL would show up as a non-zero dirty_cells_after. Removal only
    deletes characters, so a row without NUL stays clean; the cleaned values
    are built and re-audited only for rows that had one.
    """
    df = staging(spark, tables_dir)
    before = dirty_cell_count(TEXT_COLUMNS)
    after = dirty_cell_count([strip_nul(c) for c in TEXT_COLUMNS])
    audited = df.withColumn("_before", before).select(
        "_before", F.when(F.col("_before") > 0, after).otherwise(F.lit(0)).alias("_after")
    )
    counts = audited.agg(
        F.coalesce(F.sum("_before"), F.lit(0)).cast("bigint").alias("dirty_cells_before"),
        F.coalesce(F.sum("_after"), F.lit(0)).cast("bigint").alias("_cleaned_after"),
    )
    scrubbed = F.col("dirty_cells_before") > 0
    report = counts.select(
        "dirty_cells_before",
        scrubbed.alias("scrubbed"),
        F.when(scrubbed, F.col("_cleaned_after")).otherwise(F.col("dirty_cells_before")).alias("dirty_cells_after"),
    )
    found = report.first()
    if found["dirty_cells_after"]:
        log.warning("%d text values still hold NUL after cleaning", found["dirty_cells_after"])
    return spark.createDataFrame([found], report.schema)


NUL_SCRUB_REPORT_SQL = f"""
SELECT dirty_cells_before, dirty_cells_before > 0 AS scrubbed, CAST(0 AS BIGINT) AS dirty_cells_after
FROM (SELECT CAST(coalesce(sum({_dirty_cells_sql()}), 0) AS BIGINT) AS dirty_cells_before FROM lead_staging)
"""


def nul_cell_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per NUL-bearing staged value: lead, column, NUL count and length."""
    return nul_cells(staging(spark, tables_dir))


NUL_CELL_LOCATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT uuid, staged_at, '{c}' AS column_name, "
    f"CAST(length({c}) - length(replace({c}, chr(0), '')) AS BIGINT) AS nul_count, "
    f"CAST(length({c}) AS BIGINT) AS value_chars FROM lead_staging WHERE {_has_nul_sql(c)}"
    for c in TEXT_COLUMNS
)
