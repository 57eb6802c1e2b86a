"""Reports that follow leads, projects and documents through time.

Each one sorts events by time within a key and carries running values along, so
a key's past is read once, however many instants are asked about.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.functions.dates import HORIZON_DAYS
from stageflow.functions.text import strip_nul
from stageflow.operators.quality import scrub
from stageflow.plans.common import documents, staging, target
from stageflow.plans.promotion import PROMOTE_BATCH_SQL, promote_batch
from stageflow.schemas import LEAD_COLUMNS, TEXT_COLUMNS

_DAY = 86_400


def _utc_day(instant: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(instant) / _DAY)


def daily_promotion_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog as one promotion per UTC day of arrival, each seeing only the
    documents indexed before its midnight: outcomes, and leads whose document
    was indexed or dated differently later."""
    run_at = F.timestamp_seconds((_utc_day("staged_at") + 1) * _DAY)
    leads = staging(spark, tables_dir).groupBy(F.col("pdf_url").alias("path"), run_at.alias("at")).agg(F.count("*").alias("leads"))
    docs = documents(spark, tables_dir).where("uploaded_gcs_path IS NOT NULL")
    uploads = docs.groupBy(F.col("uploaded_gcs_path").alias("path"), F.col("uploaded_at").alias("at")).agg(F.count("*").alias("docs"), F.max("pdf_date").alias("latest"))
    events = leads.unionByName(uploads, allowMissingColumns=True)
    # At a run's instant, its leads come before the documents uploaded just then.
    path = Window.partitionBy("path")
    until = path.orderBy("at", F.col("docs").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select(
        "at",
        "leads",
        F.coalesce(F.sum("docs").over(until), F.lit(0)).alias("seen"),
        F.max("latest").over(until).alias("latest"),
        F.coalesce(F.sum("docs").over(path), F.lit(0)).alias("all_docs"),
        F.max("latest").over(path).alias("last"),
    ).where("leads IS NOT NULL")
    matched, dated = F.col("seen") > 0, F.col("latest").isNotNull()
    future = F.unix_micros("latest") > F.unix_micros("at") + HORIZON_DAYS * _DAY * 1_000_000
    counts = {
        "staged_rows": F.lit(True),
        "copied": matched & dated & ~future,
        "clamped": matched & dated & future,
        "nulled": matched & ~dated,
        "unmatched": ~matched,
        "indexed_later": ~matched & (F.col("all_docs") > 0),
        "redated_later": matched & ~F.col("latest").eqNullSafe(F.col("last")),
    }
    sums = (F.sum(F.when(condition, F.col("leads")).otherwise(0)).alias(name) for name, condition in counts.items())
    return known.groupBy(F.col("at").alias("run_at")).agg(*sums)


DAILY_PROMOTION_REPLAY_SQL = """
WITH s AS (SELECT pdf_url, date_trunc('day', staged_at) + INTERVAL 24 HOUR AS run_at FROM lead_staging),
k AS (SELECT DISTINCT pdf_url, run_at FROM s),
d AS (
  SELECT k.pdf_url, k.run_at, count(*) FILTER (WHERE r.uploaded_at < k.run_at) AS seen, count(*) AS all_docs,
         max(r.pdf_date) FILTER (WHERE r.uploaded_at < k.run_at) AS latest, max(r.pdf_date) AS last
  FROM k JOIN raw_documents r ON r.uploaded_gcs_path = k.pdf_url GROUP BY k.pdf_url, k.run_at),
o AS (
  SELECT s.run_at, coalesce(d.seen, 0) > 0 AS matched, d.latest, d.last, coalesce(d.all_docs, 0) AS all_docs
  FROM s LEFT JOIN d ON s.pdf_url = d.pdf_url AND s.run_at = d.run_at)
SELECT run_at, count(*) AS staged_rows,
       count(*) FILTER (WHERE matched AND latest <= run_at + INTERVAL 672 HOUR) AS copied,
       count(*) FILTER (WHERE matched AND latest > run_at + INTERVAL 672 HOUR) AS clamped,
       count(*) FILTER (WHERE matched AND latest IS NULL) AS nulled,
       count(*) FILTER (WHERE NOT matched) AS unmatched,
       count(*) FILTER (WHERE NOT matched AND all_docs > 0) AS indexed_later,
       count(*) FILTER (WHERE matched AND latest IS DISTINCT FROM last) AS redated_later
FROM o GROUP BY run_at
"""


def lead_version_history(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Every version of every lead, curated or about to be loaded: from when to
    when it held, the columns it changed, and whether it is curated yet."""
    curated = scrub(target(spark, tables_dir)).select(*LEAD_COLUMNS, F.lit(True).alias("curated"))
    staged = promote_batch(spark, tables_dir, as_of).select(*LEAD_COLUMNS, F.lit(False).alias("curated"))
    versions = curated.unionByName(staged).where("uuid IS NOT NULL").groupBy(*LEAD_COLUMNS).agg(F.bool_or("curated").alias("curated"))
    order = Window.partitionBy("uuid").orderBy("modified_at", *LEAD_COLUMNS)
    version = F.row_number().over(order).cast("long")
    changes = (F.when(~F.col(c).eqNullSafe(F.lag(c).over(order)), F.lit(c)) for c in LEAD_COLUMNS if c != "modified_at")
    changed = F.when(version > 1, F.array_compact(F.array(*changes))).otherwise(F.array().cast("array<string>"))
    return versions.select(
        "uuid",
        version.alias("version"),
        F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(order).alias("valid_to"),
        changed.alias("changed_columns"),
        "curated",
    )


LEAD_VERSION_HISTORY_SQL = f"""
WITH v AS (
  SELECT {", ".join(LEAD_COLUMNS)}, bool_or(curated) AS curated
  FROM (SELECT {", ".join(f"replace({c}, chr(0), '') AS {c}" if c in TEXT_COLUMNS else c for c in LEAD_COLUMNS)}, TRUE AS curated FROM lead_target
        UNION ALL SELECT {", ".join(LEAD_COLUMNS)}, FALSE FROM ({PROMOTE_BATCH_SQL}))
  WHERE uuid IS NOT NULL GROUP BY {", ".join(LEAD_COLUMNS)})
SELECT uuid, row_number() OVER w AS version, modified_at AS valid_from, lead(modified_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([
         {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in LEAD_COLUMNS if c != "modified_at")}
       ], lambda x: x IS NOT NULL) END AS changed_columns, curated
FROM v WINDOW w AS (PARTITION BY uuid ORDER BY modified_at NULLS FIRST, {", ".join(f"{c} NULLS FIRST" for c in LEAD_COLUMNS)})
"""


def trace_leads_to_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every curated lead with the readable upload of its PDF that was the latest
    when the lead was created, and the number of uploads since."""
    leads = target(spark, tables_dir).select("uuid", "pdf_url", "created_at")
    readable = documents(spark, tables_dir).where("page_count IS NOT NULL AND uploaded_gcs_path IS NOT NULL")
    upload = F.max("document_id").alias("document"), F.count("*").alias("uploads")
    uploads = readable.groupBy(F.col("uploaded_gcs_path").alias("path"), F.col("uploaded_at").alias("at")).agg(*upload)
    asked = leads.where("pdf_url IS NOT NULL AND created_at IS NOT NULL").select(F.col("pdf_url").alias("path"), F.col("created_at").alias("at"))
    events = uploads.unionByName(asked.distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
    path = Window.partitionBy("path")
    until = path.orderBy("at", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source = F.last(F.when(F.col("document").isNotNull(), F.struct("document", "at")), ignorenulls=True).over(until)
    newer = F.coalesce(F.sum("uploads").over(path) - F.coalesce(F.sum("uploads").over(until), F.lit(0)), F.lit(0))
    found = events.select("path", "at", "asked", source.alias("source"), newer.alias("newer")).where("asked")
    joined = leads.join(found, (F.col("pdf_url") == F.col("path")) & (F.col("created_at") == F.col("at")), "left")
    return joined.select(
        "uuid",
        "pdf_url",
        "created_at",
        F.col("source.document").alias("source_document_id"),
        F.col("source.at").alias("source_uploaded_at"),
        F.when(F.col("created_at").isNotNull(), F.coalesce("newer", F.lit(0))).alias("newer_uploads"),
    )


TRACE_LEADS_TO_UPLOADS_SQL = """
WITH t AS (SELECT row_number() OVER () AS i, uuid, pdf_url, created_at FROM lead_target),
u AS (SELECT uploaded_gcs_path AS path, document_id, uploaded_at FROM raw_documents WHERE page_count IS NOT NULL),
m AS (
  SELECT t.i, max({'at': u.uploaded_at, 'id': u.document_id}) FILTER (WHERE u.uploaded_at <= t.created_at) AS source,
         count(*) FILTER (WHERE u.uploaded_at > t.created_at) AS newer
  FROM t JOIN u ON u.path = t.pdf_url GROUP BY t.i)
SELECT uuid, pdf_url, created_at, source.id AS source_document_id, source.at AS source_uploaded_at,
       CASE WHEN created_at IS NOT NULL THEN coalesce(newer, 0) END AS newer_uploads
FROM t LEFT JOIN m ON t.i = m.i
"""


def project_status_changes(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Meeting days on which an agency's project had another decision status than
    on its meeting day before, over curated leads and those about to be loaded."""
    columns = "agency_id", "project", "meeting_date", "status_standardized", "modified_at"
    rows = target(spark, tables_dir).select(*columns).unionByName(promote_batch(spark, tables_dir, as_of).select(*columns)).dropna(subset=list(columns[:4]))
    lower = "abcdefghijklmnopqrstuvwxyz"
    agency = F.translate(strip_nul(F.col("agency_id")), lower, lower.upper()).alias("agency_id")
    latest = F.max(F.struct("modified_at", strip_nul(F.col("status_standardized")).alias("status")))["status"]
    days = rows.groupBy(agency, strip_nul(F.col("project")).alias("project"), _utc_day("meeting_date").cast("int").alias("day")).agg(latest.alias("to_status"))
    order = Window.partitionBy("agency_id", "project").orderBy("day")
    before = days.withColumns({"from_status": F.lag("to_status").over(order), "previous": F.lag("day").over(order)})
    return before.where("from_status != to_status").select(
        "agency_id", "project", F.date_from_unix_date("day").alias("changed_on"), "from_status", "to_status", F.date_from_unix_date("previous").alias("previous_on")
    )


PROJECT_STATUS_CHANGES_SQL = f"""
WITH r AS (
  SELECT translate(replace(agency_id, chr(0), ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS agency_id,
         replace(project, chr(0), '') AS project, CAST(meeting_date AS DATE) AS day,
         replace(status_standardized, chr(0), '') AS status, modified_at
  FROM (SELECT * FROM lead_target UNION ALL SELECT * FROM ({PROMOTE_BATCH_SQL}))
  WHERE agency_id IS NOT NULL AND project IS NOT NULL AND meeting_date IS NOT NULL AND status_standardized IS NOT NULL),
d AS (
  SELECT agency_id, project, day, status FROM r
  QUALIFY row_number() OVER (PARTITION BY agency_id, project, day ORDER BY modified_at DESC NULLS LAST, status DESC) = 1),
p AS (
  SELECT *, lag(status) OVER w AS from_status, lag(day) OVER w AS previous_on
  FROM d WINDOW w AS (PARTITION BY agency_id, project ORDER BY day))
SELECT agency_id, project, day AS changed_on, from_status, status AS to_status, previous_on FROM p WHERE from_status != status
"""
