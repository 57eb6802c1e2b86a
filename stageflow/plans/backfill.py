"""Reports on the meeting-date backfill of staged leads.

All of them share one plan: staging left-joined to the index reduced to one
row per path. Counting reports first count the leads that share a path and
what else the report tells apart, so a path that many leads cite is joined once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import is_future
from stageflow.functions.text import strip_nul
from stageflow.operators.backfill import UNMATCHED, attach_latest, backfill, backfilled_value, drop_helpers, fresh_key, outcome, outcome_counts, rows_where
from stageflow.plans.common import documents, report_clock, staging


def backfilled_leads(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Staged leads with meeting_date backfilled, plus old_meeting_date and outcome."""
    return backfill(
        staging(spark, tables_dir),
        documents(spark, tables_dir),
        report_clock(as_of),
        old_column="old_meeting_date",
        outcome_column="outcome",
    )


def counted_leads(spark: SparkSession, tables_dir: str, as_of: datetime | None, *columns: str) -> DataFrame:
    """Staged leads counted by path and `columns` (`lead_rows`), with the outcome
    of their backfill and, where they match, their `new_date`."""
    clock = report_clock(as_of)
    leads = staging(spark, tables_dir).groupBy("pdf_url", *columns).agg(F.count("*").alias("lead_rows"))
    joined = attach_latest(leads, documents(spark, tables_dir))
    new_date = backfilled_value(F.lit(None).cast("timestamp"), clock)
    return drop_helpers(joined.withColumns({"outcome": outcome(clock), "new_date": new_date}))


# Staging joined to the latest date per path, with the backfill outcome and the
# new meeting date at the pinned report instant.
BACKFILLED_SQL = """
WITH latest AS (
  SELECT uploaded_gcs_path AS path, max(pdf_date) AS latest
  FROM raw_documents WHERE uploaded_gcs_path IS NOT NULL GROUP BY uploaded_gcs_path),
b AS (
  SELECT s.*, s.meeting_date AS old_meeting_date, l.path IS NOT NULL AS matched, l.latest,
         CASE WHEN l.path IS NULL THEN 'unmatched'
              WHEN l.latest IS NULL THEN 'nulled'
              WHEN l.latest > TIMESTAMPTZ '2025-07-28 12:00:00+00' THEN 'clamped'
              ELSE 'copied' END AS outcome,
         CASE WHEN l.path IS NULL THEN s.meeting_date
              WHEN l.latest > TIMESTAMPTZ '2025-07-28 12:00:00+00' THEN TIMESTAMPTZ '2025-06-30 00:00:00+00'
              ELSE l.latest END AS new_meeting_date
  FROM lead_staging s LEFT JOIN latest l ON s.pdf_url = l.path)
"""


def backfill_meeting_dates(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per staged lead: its old and corrected meeting date and how it was decided."""
    return backfilled_leads(spark, tables_dir, as_of).select(
        "uuid", "pdf_url", "old_meeting_date", "meeting_date", "outcome"
    )


BACKFILL_MEETING_DATES_SQL = BACKFILLED_SQL + """
SELECT uuid, pdf_url, old_meeting_date, new_meeting_date AS meeting_date, outcome FROM b
"""


def backfill_outcome_counts(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """How many staged leads are copied, clamped, nulled or unmatched."""
    return outcome_counts(counted_leads(spark, tables_dir, as_of), rows="lead_rows")


BACKFILL_OUTCOME_COUNTS_SQL = BACKFILLED_SQL + """
SELECT count(*) FILTER (WHERE outcome = 'copied') AS copied,
       count(*) FILTER (WHERE outcome = 'clamped') AS clamped,
       count(*) FILTER (WHERE outcome = 'nulled') AS nulled,
       count(*) FILTER (WHERE outcome = 'unmatched') AS unmatched,
       count(*) AS staging_rows
FROM b
"""


def backfill_by_agency(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Backfill outcomes per agency as staged (NULL agency included)."""
    return outcome_counts(counted_leads(spark, tables_dir, as_of, "agency_id"), "agency_id", rows="lead_rows")


BACKFILL_BY_AGENCY_SQL = BACKFILLED_SQL + """
SELECT agency_id,
       count(*) FILTER (WHERE outcome = 'copied') AS copied,
       count(*) FILTER (WHERE outcome = 'clamped') AS clamped,
       count(*) FILTER (WHERE outcome = 'nulled') AS nulled,
       count(*) FILTER (WHERE outcome = 'unmatched') AS unmatched,
       count(*) AS staging_rows
FROM b GROUP BY agency_id
"""


def backfill_erased_dates(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Leads whose existing date a match would erase, since their path has no date."""
    return (
        backfilled_leads(spark, tables_dir, as_of)
        .where((F.col("outcome") == "nulled") & F.col("old_meeting_date").isNotNull())
        .select("uuid", "pdf_url", F.col("old_meeting_date").alias("meeting_date"))
    )


BACKFILL_ERASED_DATES_SQL = BACKFILLED_SQL + """
SELECT uuid, pdf_url, old_meeting_date AS meeting_date FROM b
WHERE outcome = 'nulled' AND old_meeting_date IS NOT NULL
"""


def backfill_changed_rows(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Leads the backfill matches, and those whose meeting date really changes."""
    matched = F.col("outcome") != UNMATCHED
    changed = matched & ~F.col("new_date").eqNullSafe(F.col("meeting_date"))
    return counted_leads(spark, tables_dir, as_of, "meeting_date").agg(
        rows_where(matched, "lead_rows").alias("rows_matched"), rows_where(changed, "lead_rows").alias("rows_changed")
    )


BACKFILL_CHANGED_ROWS_SQL = BACKFILLED_SQL + """
SELECT count(*) FILTER (WHERE matched) AS rows_matched,
       count(*) FILTER (WHERE new_meeting_date IS DISTINCT FROM old_meeting_date) AS rows_changed
FROM b
"""


def match_coverage(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Matched leads whose meeting date is non-NULL after the backfill."""
    return counted_leads(spark, tables_dir, as_of).agg(
        rows_where(F.col("new_date").isNotNull(), "lead_rows").alias("updated_count")
    )


MATCH_COVERAGE_SQL = BACKFILLED_SQL + """
SELECT count(*) FILTER (WHERE matched AND new_meeting_date IS NOT NULL) AS updated_count FROM b
"""


def match_coverage_stages(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Match coverage before the backfill, after it, and once NUL removal lets
    cleaned paths match (the backfill itself used the paths as staged)."""
    b = counted_leads(spark, tables_dir, as_of, "meeting_date")
    paths = (
        documents(spark, tables_dir)
        .where(F.col("uploaded_gcs_path").isNotNull())
        .select(F.col("uploaded_gcs_path").alias("_clean_path"))
        .distinct()
        .withColumn("_clean_path", fresh_key("_clean_path"))
    )
    b = b.join(paths, strip_nul(F.col("pdf_url")) == F.col("_clean_path"), "left")
    matched = F.col("outcome") != UNMATCHED
    dated = F.when(matched, F.col("new_date").isNotNull()).otherwise(F.col("meeting_date").isNotNull())
    return b.agg(
        rows_where(matched & F.col("meeting_date").isNotNull(), "lead_rows").alias("before_backfill"),
        rows_where(matched & dated, "lead_rows").alias("after_backfill"),
        rows_where(F.col("_clean_path").isNotNull() & dated, "lead_rows").alias("after_scrub"),
    )


MATCH_COVERAGE_STAGES_SQL = BACKFILLED_SQL + """
, paths AS (SELECT DISTINCT uploaded_gcs_path AS path FROM raw_documents WHERE uploaded_gcs_path IS NOT NULL)
SELECT count(*) FILTER (WHERE matched AND old_meeting_date IS NOT NULL) AS before_backfill,
       count(*) FILTER (WHERE matched AND new_meeting_date IS NOT NULL) AS after_backfill,
       count(*) FILTER (WHERE p.path IS NOT NULL AND new_meeting_date IS NOT NULL) AS after_scrub
FROM b LEFT JOIN paths p ON replace(b.pdf_url, chr(0), '') = p.path
"""


def unmatched_leads(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Leads with no PDF path or an unindexed one; their date stays as staged."""
    return (
        backfilled_leads(spark, tables_dir, as_of)
        .where(F.col("outcome") == UNMATCHED)
        .select(
            "uuid",
            "pdf_url",
            "agency_id",
            "meeting_date",
            F.when(F.col("pdf_url").isNull(), F.lit("no_pdf_url")).otherwise(F.lit("no_document")).alias("reason"),
        )
    )


UNMATCHED_LEADS_SQL = BACKFILLED_SQL + """
SELECT uuid, pdf_url, agency_id, meeting_date,
       CASE WHEN pdf_url IS NULL THEN 'no_pdf_url' ELSE 'no_document' END AS reason
FROM b WHERE outcome = 'unmatched'
"""


def unclamped_future_meeting_dates(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Leads still dated beyond the horizon after the backfill (only unmatched ones can be)."""
    clock = report_clock(as_of)
    return (
        backfilled_leads(spark, tables_dir, as_of)
        .where(is_future("meeting_date", clock))
        .select("uuid", "pdf_url", "agency_id", "meeting_date")
    )


UNCLAMPED_FUTURE_MEETING_DATES_SQL = BACKFILLED_SQL + """
SELECT uuid, pdf_url, agency_id, new_meeting_date AS meeting_date FROM b
WHERE new_meeting_date > TIMESTAMPTZ '2025-07-28 12:00:00+00'
"""


def leads_per_pdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cited PDF path: leads citing it, indexed uploads, and dated uploads.

    Both sides are reduced to one row per path before the join, so a PDF cited
    by a large share of all leads is still a single row in the join.
    """
    leads = (
        staging(spark, tables_dir)
        .where(F.col("pdf_url").isNotNull())
        .groupBy("pdf_url")
        .agg(F.count(F.lit(1)).alias("lead_rows"))
    )
    docs = (
        documents(spark, tables_dir)
        .where(F.col("uploaded_gcs_path").isNotNull())
        .groupBy("uploaded_gcs_path")
        .agg(F.count(F.lit(1)).alias("document_rows"), F.count("pdf_date").alias("dated_documents"))
    )
    joined = leads.join(docs, leads["pdf_url"] == docs["uploaded_gcs_path"], "left")
    return joined.select(
        "pdf_url",
        "lead_rows",
        F.coalesce("document_rows", F.lit(0)).alias("document_rows"),
        F.coalesce("dated_documents", F.lit(0)).alias("dated_documents"),
    )


LEADS_PER_PDF_SQL = """
SELECT s.pdf_url, s.lead_rows, coalesce(d.document_rows, 0) AS document_rows,
       coalesce(d.dated_documents, 0) AS dated_documents
FROM (SELECT pdf_url, count(*) AS lead_rows FROM lead_staging WHERE pdf_url IS NOT NULL GROUP BY pdf_url) s
LEFT JOIN (SELECT uploaded_gcs_path, count(*) AS document_rows, count(pdf_date) AS dated_documents
           FROM raw_documents WHERE uploaded_gcs_path IS NOT NULL GROUP BY uploaded_gcs_path) d
  ON s.pdf_url = d.uploaded_gcs_path
"""
