"""Promote staged leads into the curated table.

One run:

1. pins the staging files it will load (later arrivals wait for the next run);
2. checks the stored schema of all of them, and fails before writing if a
   declared column is missing or mistyped in any;
3. counts the pinned rows and their NUL-bearing cells in one scan;
4. counts the curated table;
5. appends one promoted row per staged row: meeting date backfilled from the
   latest document date of its path, NULs removed, conformed to the 24 curated
   columns. The re-audit of the cleaned values is observed during this write, so
   it costs no extra scan. All rows are written before the first one appears;
6. recounts the curated table from a fresh read;
7. purges the pinned staging files, only if the curated table grew by exactly
   the staged count. Rows that arrived meanwhile stay staged.

A rerun after a stop loads the batch again from its start, as a plain append
does. With `resume`, a run continues the stopped one instead: it adds what is
missing and then purges, wherever that one stopped.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.functions.dates import RunClock
from stageflow.functions.reconcile import PURGED, reconcile_value
from stageflow.functions.text import dirty_cell_count
from stageflow.operators.backfill import (
    CLAMPED,
    COPIED,
    NULLED,
    UNMATCHED,
    attach_latest,
    backfill,
    outcome,
)
from stageflow.operators.conform import conform, require_schema
from stageflow.operators.profile import row_count
from stageflow.operators.quality import scrub
from stageflow.plans.common import documents, report_clock, side_by_side, staging, target
from stageflow.schemas import LEAD_SCHEMA, STAGING_SCHEMA, TARGET_COLUMNS, TARGET_SCHEMA, TEXT_COLUMNS
from stageflow.sources.changes import Change, TableFile, finish_changes, open_changes
from stageflow.sources.tables import (
    LeadTables,
    Snapshot,
    purge,
    read_documents,
    read_target,
    storage_path,
    stored_schema,
    take_snapshot,
)

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_rows", T.LongType(), True),
        T.StructField("dirty_cells_before", T.LongType(), True),
        T.StructField("dirty_cells_after", T.LongType(), True),
        T.StructField("target_before", T.LongType(), True),
        T.StructField("target_after", T.LongType(), True),
        T.StructField("rows_added", T.LongType(), True),
        T.StructField("outcome", T.StringType(), False),
    ]
)


@dataclass(frozen=True)
class PromotionReport:
    source_rows: int | None
    dirty_cells_before: int | None
    dirty_cells_after: int | None
    target_before: int | None
    target_after: int | None
    rows_added: int | None
    outcome: str

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(asdict(self).values())], REPORT_SCHEMA)


# Called after each step with the step name and what it found, for logging,
# notifications or tests that need to act between steps.
StepHook = Callable[[str, dict], None]


def promoted_rows(
    leads: DataFrame,
    docs: DataFrame,
    clock: RunClock,
    *,
    restrict_lookup: bool = False,
) -> DataFrame:
    """The rows a run appends: backfilled meeting date (matched on the path as
    staged), NULs removed from the text columns, conformed to the curated schema.
    `restrict_lookup` suits small slices of staging (see `attach_latest`)."""
    backfilled = backfill(leads, docs, clock, restrict_lookup=restrict_lookup)
    return conform(scrub(backfilled), TARGET_SCHEMA)


def purge_if_verified(
    spark: SparkSession,
    snapshot: Snapshot,
    source_rows: int | None,
    target_before: int | None,
    target_after: int | None,
) -> str:
    """Apply the count guard and purge the snapshot only when it holds."""
    verdict = reconcile_value(source_rows, target_before, target_after)
    if verdict == PURGED:
        purge(spark, snapshot)
    else:
        log.warning(
            "staging kept: %s (staged %s, curated before %s, after %s)",
            verdict,
            source_rows,
            target_before,
            target_after,
        )
    return verdict


def _recount(spark: SparkSession, target_location: str) -> int | None:
    """The curated table's rows, or None if they can't be counted now."""
    try:
        return read_target(spark, target_location).count()
    except Exception:
        log.exception("the curated table can't be counted")
        return None


class StagingReplaced(RuntimeError):
    """Staged files were replaced or removed while a run was reading them."""


def require_unchanged(spark: SparkSession, snapshot: Snapshot) -> None:
    """Raise StagingReplaced unless every file of the snapshot is still staged as it was."""
    gone = {*snapshot.files} - {*take_snapshot(spark, snapshot.location).files}
    if gone:
        raise StagingReplaced(f"replaced or removed while being read: {sorted(f.path for f in gone)}")


LOAD = "load-"


def promote(
    spark: SparkSession,
    tables: LeadTables,
    as_of: datetime | None = None,
    *,
    purge: bool = True,
    resume: bool = False,
    first: Column | None = None,
    on_step: StepHook | None = None,
) -> PromotionReport:
    """Run one promotion of `tables.staging` into `tables.target`.

    `as_of` fixes the run instant for the date clamp (now when omitted).
    With `resume`, the latest run that was stopped after writing its rows is
    completed, as of its own instant; without one, this is an ordinary run.
    Staged rows that meet the condition `first` appear in the curated table
    before the others. If the curated table can't be counted after the append,
    the outcome is `unverified` and staging is kept.
    Raises SchemaMismatch if staging has drifted, and StagingReplaced if its files
    are replaced during the run, both before the curated table changes.
    """
    notify = on_step or (lambda step, info: None)
    finish_changes(spark, storage_path(spark, tables.staging))
    target_path = storage_path(spark, tables.target)
    stopped = sorted((x for x in open_changes(spark, target_path) if x.name.startswith(LOAD)), key=lambda x: x.name)
    if resume and stopped:
        load = stopped.pop()
    else:
        load = _written_load(spark, tables, target_path, RunClock(as_of) if as_of else RunClock.now(), first, notify)
    for abandoned in stopped:
        abandoned.close()

    counted = load.note()
    load.carry_out(lambda step: notify("appended_part", {"part": step}))
    notify("appended", {"rows_written": counted["source_rows"], "dirty_cells_after": counted["dirty_cells_after"]})
    target_before = counted["target_before"]
    target_after = _recount(spark, tables.target)
    notify("recounted_target", {"target_after": target_after})

    snapshot = Snapshot(tables.staging, counted["staging_root"], tuple(TableFile(*x) for x in counted["staged"]))
    if purge:
        verdict = purge_if_verified(spark, snapshot, counted["source_rows"], target_before, target_after)
    else:
        verdict = reconcile_value(counted["source_rows"], target_before, target_after)
    load.close()
    notify("reconciled", {"outcome": verdict})
    return PromotionReport(
        source_rows=counted["source_rows"],
        dirty_cells_before=counted["dirty_cells_before"],
        dirty_cells_after=counted["dirty_cells_after"],
        target_before=target_before,
        target_after=target_after,
        rows_added=None if target_after is None else target_after - target_before,
        outcome=verdict,
    )


def _written_load(spark: SparkSession, tables: LeadTables, target_path: str, clock: RunClock, first: Column | None, notify: StepHook) -> Change:
    """Everything up to the append: the promoted rows, written but not yet in the
    curated table, with a note of the counts and staging files behind them."""
    snapshot = take_snapshot(spark, tables.staging)
    require_schema(stored_schema(spark, snapshot), LEAD_SCHEMA)
    leads = snapshot.read(spark)
    counts = leads.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(dirty_cell_count(TEXT_COLUMNS)), F.lit(0)).alias("dirty"),
    ).first()
    source_rows, dirty_before = int(counts["rows"]), int(counts["dirty"])
    notify("counted_staging", {"source_rows": source_rows, "dirty_cells_before": dirty_before})
    if dirty_before:
        log.warning("staging holds %d NUL-bearing text values; they are removed on load", dirty_before)

    target_before = read_target(spark, tables.target).count()
    notify("counted_target", {"target_before": target_before})

    # Names sort by time, so the latest stopped load is the last one.
    load = Change(spark, target_path, f"{LOAD}{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
    docs = read_documents(spark, tables.documents)
    is_first = F.coalesce(first, F.lit(False)) if first is not None else None
    dirty_after = 0
    for part in [leads] if is_first is None else [leads.where(is_first), leads.where(~is_first)]:
        observed = Observation("promoted_batch")
        dirty = F.coalesce(F.sum(dirty_cell_count(TEXT_COLUMNS)), F.lit(0)).alias("dirty_after")
        load.write(promoted_rows(part, docs, clock).observe(observed, dirty))
        dirty_after += observed.get.get("dirty_after") or 0
    if dirty_after:
        log.warning("%d text values still hold NUL after cleaning", dirty_after)
    require_unchanged(spark, snapshot)
    load.record(
        {
            "source_rows": source_rows,
            "dirty_cells_before": dirty_before,
            "dirty_cells_after": dirty_after,
            "target_before": target_before,
            "staging_root": snapshot.root,
            "staged": [astuple(f) for f in snapshot.files],
        }
    )
    notify("written", {"source_rows": source_rows})
    return load


REWRITE = "rewrite-"


def rewrite_staging(
    spark: SparkSession,
    staging_path: str,
    documents_path: str,
    as_of: datetime | None = None,
    *,
    on_step: StepHook | None = None,
) -> int:
    """Persist the backfilled meeting dates and the NUL removal into staging,
    as an in-place update of the table would.

    All corrected rows are written before the files they came from are replaced.
    Stopped before that, the rewrite has changed nothing; stopped later, the next
    call completes it and corrects nothing twice. Rows that land meanwhile are
    left alone. A second whole run may correct more dates, since cleaned paths
    can then match. Returns the number of staging files rewritten.
    """
    notify = on_step or (lambda step, info: None)
    path = storage_path(spark, staging_path)
    stopped = [x for x in open_changes(spark, path) if x.name.startswith(REWRITE)]
    if stopped:
        replaced = sum(len(x.note()["staged"]) for x in stopped)
        finish_changes(spark, path)
        return replaced
    finish_changes(spark, path)
    clock = RunClock(as_of) if as_of else RunClock.now()
    snapshot = take_snapshot(spark, staging_path)
    require_schema(stored_schema(spark, snapshot), LEAD_SCHEMA)
    rewrite = Change(spark, path, f"{REWRITE}{uuid.uuid4().hex}")
    rewrite.replace(snapshot.files)
    rewrite.write(scrub(backfill(snapshot.read(spark), read_documents(spark, documents_path), clock)))
    notify("written", {})
    require_unchanged(spark, snapshot)
    rewrite.record({"staged": [f.path for f in snapshot.files]})
    rewrite.carry_out(lambda step: notify("replaced_part", {"part": step}))
    rewrite.close()
    return len(snapshot.files)


def promote_batch(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The rows one promotion run would append, without writing them."""
    return promoted_rows(staging(spark, tables_dir), documents(spark, tables_dir), report_clock(as_of))


def conform_to_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged leads reshaped to the 24 curated columns, values untouched. Fails
    if a staging file lacks a declared column or holds it with another type."""
    return conformed_staging(spark, LeadTables.in_folder(tables_dir).staging)


def conformed_staging(spark: SparkSession, location: str) -> DataFrame:
    """The waiting rows in curated shape, once their stored schema is known to be whole."""
    snapshot = take_snapshot(spark, location)
    require_schema(stored_schema(spark, snapshot), LEAD_SCHEMA)
    return conform(snapshot.read(spark), TARGET_SCHEMA)


CONFORM_TO_TARGET_SQL = """
SELECT resolution_number, status, sector, project, project_value, timeline, stakeholders,
       source_timestamp, associated_companies, other_notes, agency_id, agency_name,
       CAST(NULL AS VARCHAR) AS transcript_url, title, link, meeting_date, status_standardized,
       pdf_url, created_at, modified_at, uuid, CAST(NULL AS VARCHAR) AS more_info,
       TRUE AS is_active, CAST(NULL AS VARCHAR) AS audio_gcs_path
FROM lead_staging
"""


def promote_preview(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """What a run would do, without writing: staged rows, NUL-bearing values,
    backfill outcomes, curated size now and after the append.

    The per-row NUL count is taken before the join, so only the path and one
    integer per lead cross the shuffle; staging is scanned once.
    """
    clock = report_clock(as_of)
    narrow = staging(spark, tables_dir).select(
        "pdf_url", dirty_cell_count(TEXT_COLUMNS).alias("_dirty")
    )
    joined = attach_latest(narrow, documents(spark, tables_dir)).withColumn("outcome", outcome(clock))
    lead_side = joined.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.coalesce(F.sum("_dirty"), F.lit(0)).cast("bigint").alias("dirty_cells"),
        *[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in (COPIED, CLAMPED, NULLED, UNMATCHED)],
    )
    curated = row_count(target(spark, tables_dir), "target_rows")
    combined = side_by_side(lead_side, curated)
    return combined.select(
        "source_rows",
        "dirty_cells",
        "copied",
        "clamped",
        "nulled",
        "unmatched",
        "target_rows",
        (F.col("target_rows") + F.col("source_rows")).alias("expected_target_after"),
    )


PROMOTE_PREVIEW_SQL = """
WITH latest AS (
  SELECT uploaded_gcs_path AS path, max(pdf_date) AS latest
  FROM raw_documents WHERE uploaded_gcs_path IS NOT NULL GROUP BY uploaded_gcs_path),
b AS (
  SELECT CASE WHEN l.path IS NULL THEN 'unmatched'
              WHEN l.latest IS NULL THEN 'nulled'
              WHEN l.latest > TIMESTAMPTZ '2025-07-28 12:00:00+00' THEN 'clamped'
              ELSE 'copied' END AS outcome,
         DIRTY AS n
  FROM lead_staging s LEFT JOIN latest l ON s.pdf_url = l.path)
SELECT count(*) AS source_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS dirty_cells,
       count(*) FILTER (WHERE outcome = 'copied') AS copied,
       count(*) FILTER (WHERE outcome = 'clamped') AS clamped,
       count(*) FILTER (WHERE outcome = 'nulled') AS nulled,
       count(*) FILTER (WHERE outcome = 'unmatched') AS unmatched,
       (SELECT count(*) FROM lead_target) AS target_rows,
       (SELECT count(*) FROM lead_target) + count(*) AS expected_target_after
FROM b
""".replace(
    "DIRTY", " + ".join(f"(CASE WHEN strpos(s.{c}, chr(0)) > 0 THEN 1 ELSE 0 END)" for c in TEXT_COLUMNS)
)


# The rows one run appends: backfilled date matched on the path as staged,
# NULs removed from the 17 text columns, conformed to the 24 curated columns.
PROMOTE_BATCH_SQL = """
WITH latest AS (
  SELECT uploaded_gcs_path AS path, max(pdf_date) AS latest
  FROM raw_documents WHERE uploaded_gcs_path IS NOT NULL GROUP BY uploaded_gcs_path)
SELECT COLUMNS
FROM lead_staging s LEFT JOIN latest l ON s.pdf_url = l.path
""".replace(
    "COLUMNS",
    ", ".join(
        (
            f"replace(s.{c}, chr(0), '') AS {c}"
            if c in TEXT_COLUMNS
            else "CASE WHEN l.path IS NULL THEN s.meeting_date "
            "WHEN l.latest > TIMESTAMPTZ '2025-07-28 12:00:00+00' THEN TIMESTAMPTZ '2025-06-30 00:00:00+00' "
            "ELSE l.latest END AS meeting_date"
            if c == "meeting_date"
            else "TRUE AS is_active"
            if c == "is_active"
            else f"CAST(NULL AS VARCHAR) AS {c}"
            if c in ("transcript_url", "more_info", "audio_gcs_path")
            else f"s.{c}"
        )
        for c in TARGET_COLUMNS
    ),
)
