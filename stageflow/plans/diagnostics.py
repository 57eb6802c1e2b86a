"""Diagnostics of the staging backlog and the document index: why leads miss
their PDF, how late they arrive, where identifiers or names come in several
versions, and which agencies' uploads carry unusable dates.

Each one reduces the large side by key (map-side first) before any join or
window, so a hot agency or PDF path is one row by the time data is exchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import is_future
from stageflow.functions.text import strip_nul
from stageflow.plans.backfill import BACKFILLED_SQL, backfilled_leads
from stageflow.operators.backfill import fresh_key
from stageflow.plans.common import documents, report_clock, staging, target
from stageflow.schemas import LEAD_COLUMNS

# Lateness threshold: created more than this long before it was staged.
LATE_AFTER_DAYS = 30
_MICROS_PER_DAY = 86_400_000_000


def normalized_path(c: Column | str) -> Column:
    """A path with NULs removed, surrounding blanks trimmed and letters lower-cased."""
    return F.lower(F.trim(strip_nul(F.col(c) if isinstance(c, str) else c)))


def unmatched_path_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched staged leads whose path would match an indexed path once NULs,
    surrounding blanks and case are ignored: the share of the unmatched backlog
    that is path spelling rather than a missing PDF."""
    docs = documents(spark, tables_dir).where(F.col("uploaded_gcs_path").isNotNull())
    exact = docs.select(F.col("uploaded_gcs_path").alias("_exact")).distinct().withColumn("_exact", fresh_key("_exact"))
    by_form = docs.groupBy(normalized_path("uploaded_gcs_path").alias("_form")).agg(
        F.min("uploaded_gcs_path").alias("matched_path"),
        F.countDistinct("uploaded_gcs_path").alias("candidate_paths"),
    ).withColumn("_form", fresh_key("_form"))
    leads = staging(spark, tables_dir).select("uuid", "pdf_url", "agency_id").where(F.col("pdf_url").isNotNull())
    unmatched = leads.join(exact, leads["pdf_url"] == exact["_exact"], "left_anti")
    return unmatched.join(by_form, normalized_path("pdf_url") == F.col("_form"), "inner").select(
        "uuid", "pdf_url", "agency_id", "matched_path", "candidate_paths"
    )


UNMATCHED_PATH_VARIANTS_SQL = """
WITH forms AS (
  SELECT lower(trim(replace(uploaded_gcs_path, chr(0), ''))) AS form,
         min(uploaded_gcs_path) AS matched_path, count(DISTINCT uploaded_gcs_path) AS candidate_paths
  FROM raw_documents WHERE uploaded_gcs_path IS NOT NULL GROUP BY 1)
SELECT s.uuid, s.pdf_url, s.agency_id, f.matched_path, f.candidate_paths
FROM lead_staging s JOIN forms f ON lower(trim(replace(s.pdf_url, chr(0), ''))) = f.form
WHERE s.pdf_url IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_documents d WHERE d.uploaded_gcs_path = s.pdf_url)
"""


def staging_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per UTC day of arrival, with rows created more than 30 days
    before they were staged, rows without a creation instant, and agencies."""
    s = staging(spark, tables_dir)
    day = F.date_from_unix_date(F.floor(F.unix_micros("staged_at") / F.lit(_MICROS_PER_DAY)).cast("int"))
    lag = F.unix_micros("staged_at") - F.unix_micros("created_at")
    return s.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_if(lag > F.lit(LATE_AFTER_DAYS * _MICROS_PER_DAY)).alias("late_rows"),
        F.count_if(F.col("created_at").isNull()).alias("no_created_at"),
        F.countDistinct("agency_id").alias("agencies"),
    )


STAGING_ARRIVALS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', staged_at) AS DATE) AS arrival_day,
       count(*) AS staging_rows,
       count(*) FILTER (WHERE epoch_us(staged_at) - epoch_us(created_at) > 2592000000000) AS late_rows,
       count(*) FILTER (WHERE created_at IS NULL) AS no_created_at,
       count(DISTINCT agency_id) AS agencies
FROM lead_staging GROUP BY 1
"""


def agency_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agencies whose staged display name comes in several versions (case,
    blanks, NULL): one row per (agency, name as stored) with its rows."""
    per_name = (
        staging(spark, tables_dir)
        .where(F.col("agency_id").isNotNull())
        .groupBy("agency_id", "agency_name")
        .agg(F.count(F.lit(1)).alias("staging_rows"))
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("agency_id"))
    return per_name.withColumn("name_variants", variants).where(F.col("name_variants") > 1)


AGENCY_NAME_VARIANTS_SQL = """
SELECT * FROM (
  SELECT agency_id, agency_name, count(*) AS staging_rows,
         count(*) OVER (PARTITION BY agency_id) AS name_variants
  FROM lead_staging WHERE agency_id IS NOT NULL GROUP BY agency_id, agency_name)
WHERE name_variants > 1
"""


def restaged_lead_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged lead identifiers with several differing versions (the 20 lead
    columns compared, NULL equal to NULL), with the newest modification
    instant: what an upsert by identifier would have to choose between."""
    per_version = (
        staging(spark, tables_dir)
        .where(F.col("uuid").isNotNull())
        .groupBy(*LEAD_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_version.groupBy("uuid")
        .agg(
            F.sum("_n").cast("bigint").alias("staging_rows"),
            F.count(F.lit(1)).alias("distinct_versions"),
            F.max("modified_at").alias("latest_modified_at"),
        )
        .where(F.col("distinct_versions") >= 2)
    )


RESTAGED_LEAD_VERSIONS_SQL = f"""
SELECT uuid, CAST(sum(n) AS BIGINT) AS staging_rows, count(*) AS distinct_versions,
       max(modified_at) AS latest_modified_at
FROM (SELECT {", ".join(LEAD_COLUMNS)}, count(*) AS n FROM lead_staging WHERE uuid IS NOT NULL
      GROUP BY {", ".join(LEAD_COLUMNS)})
GROUP BY uuid HAVING count(*) >= 2
"""


def documents_per_agency(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per agency and document type: uploads, distinct paths, and uploads that
    are undated, dated beyond the horizon, or unreadable (no page count)."""
    clock = report_clock(as_of)
    docs = documents(spark, tables_dir)
    return docs.groupBy("agency_id", "doc_type").agg(
        F.count(F.lit(1)).alias("document_rows"),
        F.countDistinct("uploaded_gcs_path").alias("distinct_paths"),
        F.count_if(F.col("pdf_date").isNull()).alias("undated"),
        F.count_if(is_future("pdf_date", clock)).alias("future_dated"),
        F.count_if(F.col("page_count").isNull()).alias("unreadable"),
        F.sum("file_size_bytes").cast("bigint").alias("total_bytes"),
    )


DOCUMENTS_PER_AGENCY_SQL = """
SELECT agency_id, doc_type, count(*) AS document_rows, count(DISTINCT uploaded_gcs_path) AS distinct_paths,
       count(*) FILTER (WHERE pdf_date IS NULL) AS undated,
       count(*) FILTER (WHERE pdf_date > TIMESTAMPTZ '2025-07-28 12:00:00+00') AS future_dated,
       count(*) FILTER (WHERE page_count IS NULL) AS unreadable,
       CAST(sum(file_size_bytes) AS BIGINT) AS total_bytes
FROM raw_documents GROUP BY agency_id, doc_type
"""


def target_versions_superseded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated lead identifiers that staging carries with a later modification
    instant than every curated row of the identifier: rows a load appends as
    newer content rather than as a repeat. Both tables are reduced to one row
    per identifier before the join."""
    staged = (
        staging(spark, tables_dir)
        .where(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("staging_rows"), F.max("modified_at").alias("latest_staged_modified_at"))
    )
    curated = (
        target(spark, tables_dir)
        .where(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("target_rows"), F.max("modified_at").alias("latest_target_modified_at"))
    )
    newer = F.col("latest_staged_modified_at").isNotNull() & (
        F.col("latest_target_modified_at").isNull()
        | (F.col("latest_staged_modified_at") > F.col("latest_target_modified_at"))
    )
    return (
        curated.join(staged, "uuid", "inner")
        .where(newer)
        .select("uuid", "target_rows", "staging_rows", "latest_target_modified_at", "latest_staged_modified_at")
    )


TARGET_VERSIONS_SUPERSEDED_SQL = """
SELECT t.uuid, t.target_rows, s.staging_rows, t.latest_target_modified_at, s.latest_staged_modified_at
FROM (SELECT uuid, count(*) AS target_rows, max(modified_at) AS latest_target_modified_at
      FROM lead_target WHERE uuid IS NOT NULL GROUP BY uuid) t
JOIN (SELECT uuid, count(*) AS staging_rows, max(modified_at) AS latest_staged_modified_at
      FROM lead_staging WHERE uuid IS NOT NULL GROUP BY uuid) s ON t.uuid = s.uuid
WHERE s.latest_staged_modified_at IS NOT NULL
  AND (t.latest_target_modified_at IS NULL OR s.latest_staged_modified_at > t.latest_target_modified_at)
"""


# Placeholder meeting dates that extraction writes when it finds no real date.
PLACEHOLDER_DATES = {
    "placeholder_1900": datetime(1900, 1, 1, tzinfo=timezone.utc),
    "default_2025_01_01": datetime(2025, 1, 1, tzinfo=timezone.utc),
}
DATE_CATEGORIES = ("missing", "placeholder_1900", "default_2025_01_01", "beyond_horizon", "plausible")


def _date_category(c: Column, clock) -> Column:
    expr = F.when(c.isNull(), F.lit("missing"))
    for name, value in PLACEHOLDER_DATES.items():
        expr = expr.when(c == F.lit(value), F.lit(name))
    return expr.when(is_future(c, clock), F.lit("beyond_horizon")).otherwise(F.lit("plausible"))


def meeting_date_quality(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Staged meeting dates by kind (missing, 1900-01-01 placeholder,
    2025-01-01 default, beyond the horizon, plausible), as staged and after
    the backfill: what the correction fixes and what it leaves."""
    b = backfilled_leads(spark, tables_dir, as_of)
    clock = report_clock(as_of)
    staged = b.select(_date_category(F.col("old_meeting_date"), clock).alias("category"), F.lit(1).alias("_s"), F.lit(0).alias("_a"))
    after = b.select(_date_category(F.col("meeting_date"), clock).alias("category"), F.lit(0).alias("_s"), F.lit(1).alias("_a"))
    counted = (
        staged.unionByName(after)
        .groupBy("category")
        .agg(F.sum("_s").cast("bigint").alias("staged_rows"), F.sum("_a").cast("bigint").alias("after_backfill_rows"))
    )
    return counted


MEETING_DATE_QUALITY_SQL = BACKFILLED_SQL + """
, cats AS (
  SELECT CASE WHEN old_meeting_date IS NULL THEN 'missing'
              WHEN old_meeting_date = TIMESTAMPTZ '1900-01-01 00:00:00+00' THEN 'placeholder_1900'
              WHEN old_meeting_date = TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'default_2025_01_01'
              WHEN old_meeting_date > TIMESTAMPTZ '2025-07-28 12:00:00+00' THEN 'beyond_horizon'
              ELSE 'plausible' END AS category, 1 AS s, 0 AS a FROM b
  UNION ALL
  SELECT CASE WHEN new_meeting_date IS NULL THEN 'missing'
              WHEN new_meeting_date = TIMESTAMPTZ '1900-01-01 00:00:00+00' THEN 'placeholder_1900'
              WHEN new_meeting_date = TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'default_2025_01_01'
              WHEN new_meeting_date > TIMESTAMPTZ '2025-07-28 12:00:00+00' THEN 'beyond_horizon'
              ELSE 'plausible' END, 0, 1 FROM b)
SELECT category, CAST(sum(s) AS BIGINT) AS staged_rows, CAST(sum(a) AS BIGINT) AS after_backfill_rows
FROM cats GROUP BY category
"""

TOP_CITED = 20


def top_cited_pdfs(spark: SparkSession, tables_dir: str, top: int = TOP_CITED) -> DataFrame:
    """The `top` PDF paths cited by the most staged leads (ties by path), with
    their share of all leads: the paths that concentrate the backfill join.
    The ranking is a top-k over one row per path (each task keeps its own
    top k before the final merge); the total is one count."""
    leads = staging(spark, tables_dir)
    total = leads.count()
    per_path = leads.where(F.col("pdf_url").isNotNull()).groupBy("pdf_url").agg(F.count(F.lit(1)).alias("lead_rows"))
    ranked = per_path.orderBy(F.desc("lead_rows"), F.asc("pdf_url")).limit(top)
    return ranked.select("pdf_url", "lead_rows", (F.col("lead_rows") / F.lit(max(total, 1))).alias("lead_share"))


TOP_CITED_PDFS_SQL = """
SELECT pdf_url, lead_rows, lead_rows / (SELECT count(*) FROM lead_staging) AS lead_share
FROM (SELECT pdf_url, count(*) AS lead_rows FROM lead_staging WHERE pdf_url IS NOT NULL GROUP BY pdf_url)
ORDER BY lead_rows DESC, pdf_url ASC LIMIT 20
"""
