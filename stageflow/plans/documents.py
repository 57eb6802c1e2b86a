"""Reports over the document index: latest dates per path and implausible dates.

These read only the columns they need (path, date, id, agency), so the scan
prunes the rest of the index.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import clamp_future, is_future
from stageflow.operators.backfill import latest_per_key
from stageflow.plans.common import documents, report_clock, staging


def latest_document_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest non-NULL PDF date per storage path, the NULL path included."""
    return latest_per_key(documents(spark, tables_dir), "uploaded_gcs_path", "pdf_date", "latest_pdf_date")


LATEST_DOCUMENT_DATE_SQL = """
SELECT uploaded_gcs_path, max(pdf_date) AS latest_pdf_date
FROM raw_documents
GROUP BY uploaded_gcs_path
"""


def clamp_future_dates(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Each document's date with dates beyond the horizon replaced by the run's day start."""
    clock = report_clock(as_of)
    return documents(spark, tables_dir).select(
        "document_id", "pdf_date", clamp_future("pdf_date", clock).alias("clamped_date")
    )


CLAMP_FUTURE_DATES_SQL = """
SELECT document_id, pdf_date,
       CASE WHEN pdf_date > TIMESTAMPTZ '2025-07-28 12:00:00+00'
            THEN TIMESTAMPTZ '2025-06-30 00:00:00+00' ELSE pdf_date END AS clamped_date
FROM raw_documents
"""


def clamped_latest_document_date(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per non-NULL path: the latest date and the date a lead would receive from it."""
    clock = report_clock(as_of)
    docs = documents(spark, tables_dir).where(F.col("uploaded_gcs_path").isNotNull())
    return latest_per_key(docs, "uploaded_gcs_path", "pdf_date", "latest_pdf_date").withColumn(
        "backfill_date", clamp_future("latest_pdf_date", clock)
    )


CLAMPED_LATEST_DOCUMENT_DATE_SQL = """
SELECT uploaded_gcs_path, latest_pdf_date,
       CASE WHEN latest_pdf_date > TIMESTAMPTZ '2025-07-28 12:00:00+00'
            THEN TIMESTAMPTZ '2025-06-30 00:00:00+00' ELSE latest_pdf_date END AS backfill_date
FROM (SELECT uploaded_gcs_path, max(pdf_date) AS latest_pdf_date
      FROM raw_documents WHERE uploaded_gcs_path IS NOT NULL GROUP BY uploaded_gcs_path)
"""


def future_dated_documents(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Documents dated strictly beyond the horizon (a pushed-down scan filter)."""
    clock = report_clock(as_of)
    return (
        documents(spark, tables_dir)
        .where(is_future("pdf_date", clock))
        .select("document_id", "uploaded_gcs_path", "agency_id", "pdf_date")
    )


FUTURE_DATED_DOCUMENTS_SQL = """
SELECT document_id, uploaded_gcs_path, agency_id, pdf_date
FROM raw_documents
WHERE pdf_date > TIMESTAMPTZ '2025-07-28 12:00:00+00'
"""


def hidden_by_future_document(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Paths whose latest date is beyond the horizon while another upload holds a
    plausible date, which the clamp-after-max rule hides."""
    clock = report_clock(as_of)
    date = F.col("pdf_date")
    future = is_future(date, clock)
    return (
        documents(spark, tables_dir)
        .where(F.col("uploaded_gcs_path").isNotNull())
        .groupBy("uploaded_gcs_path")
        .agg(
            F.max(date).alias("latest_pdf_date"),
            F.max(F.when(~future, date)).alias("latest_plausible_date"),
            F.count_if(future).alias("future_rows"),
        )
        .where(is_future("latest_pdf_date", clock) & F.col("latest_plausible_date").isNotNull())
    )


HIDDEN_BY_FUTURE_DOCUMENT_SQL = """
SELECT * FROM (
  SELECT uploaded_gcs_path,
         max(pdf_date) AS latest_pdf_date,
         max(pdf_date) FILTER (WHERE pdf_date <= TIMESTAMPTZ '2025-07-28 12:00:00+00') AS latest_plausible_date,
         count(*) FILTER (WHERE pdf_date > TIMESTAMPTZ '2025-07-28 12:00:00+00') AS future_rows
  FROM raw_documents WHERE uploaded_gcs_path IS NOT NULL
  GROUP BY uploaded_gcs_path)
WHERE latest_pdf_date > TIMESTAMPTZ '2025-07-28 12:00:00+00' AND latest_plausible_date IS NOT NULL
"""


def documents_without_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed paths that no staged lead cites, with their upload count and latest date.

    The index is reduced per path first, and the cited paths are
    de-duplicated (map-side first) before the anti join, so a PDF cited by a
    large share of all leads is one row on the build side.
    """
    per_path = (
        documents(spark, tables_dir)
        .where(F.col("uploaded_gcs_path").isNotNull())
        .groupBy("uploaded_gcs_path")
        .agg(F.count(F.lit(1)).alias("document_rows"), F.max("pdf_date").alias("latest_pdf_date"))
    )
    cited = staging(spark, tables_dir).select(F.col("pdf_url")).where(F.col("pdf_url").isNotNull()).distinct()
    return per_path.join(cited, per_path["uploaded_gcs_path"] == cited["pdf_url"], "left_anti")


DOCUMENTS_WITHOUT_LEADS_SQL = """
SELECT uploaded_gcs_path, count(*) AS document_rows, max(pdf_date) AS latest_pdf_date
FROM raw_documents d
WHERE uploaded_gcs_path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lead_staging s WHERE s.pdf_url = d.uploaded_gcs_path)
GROUP BY uploaded_gcs_path
"""
