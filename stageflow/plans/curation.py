"""Changes to curated leads: upserts, corrected dates, repeated and superseded rows.

Each one finds the files that hold rows to change, writes these files' rows anew,
and replaces the files once the new ones are complete. Files without such rows
stay as they are. A job that was stopped is completed by its next call.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import astuple
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.functions.dates import RunClock
from stageflow.functions.text import strip_nul
from stageflow.operators.backfill import backfill
from stageflow.operators.compare import copy_differences
from stageflow.operators.conform import require_schema
from stageflow.plans.common import staging
from stageflow.plans.promotion import promoted_rows, require_unchanged
from stageflow.schemas import LEAD_COLUMNS, LEAD_SCHEMA, STAGING_SCHEMA, TARGET_COLUMNS, TARGET_SCHEMA
from stageflow.sources.changes import Change, Folder, TableFile, finish_changes, open_changes
from stageflow.sources.tables import LeadTables, Snapshot, purge, read_documents, read_target, storage_path, stored_schema, take_snapshot

log = logging.getLogger(__name__)

_FILE = "_file"
_ROW = "_row"


def newest(rows: DataFrame, key: Column, order: list[Column]) -> DataFrame:
    """One whole row per non-NULL key: the greatest by `order`, then by all
    columns in turn, NULL lowest and text by its bytes. Rows are reduced before
    they are shuffled, so a key with many rows costs one row per task."""
    ordered = F.struct(*(x.alias(f"_{i}") for i, x in enumerate(order)), F.struct(*rows.columns).alias("row"))
    return rows.where(key.isNotNull()).groupBy(key.alias("_key")).agg(F.max(ordered).alias("_newest")).select("_newest.row.*")


def latest_versions(staged: DataFrame) -> DataFrame:
    """The newest staged row of every lead, and all rows without an identifier."""
    lead = strip_nul(F.col("uuid"))
    return newest(staged, lead, [F.col("modified_at"), F.col("staged_at")]).unionByName(staged.where(lead.isNull()))


def staged_leads_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a load that keeps one version per lead would take from staging."""
    return latest_versions(staging(spark, tables_dir))


STAGED_LEADS_LATEST_VERSION_SQL = f"""
SELECT {", ".join(STAGING_SCHEMA.fieldNames())}
FROM (SELECT *, row_number() OVER (PARTITION BY replace(uuid, chr(0), '')
        ORDER BY modified_at DESC NULLS LAST, staged_at DESC NULLS LAST,
                 {", ".join(f"{c} DESC NULLS LAST" for c in STAGING_SCHEMA.fieldNames())}) AS n
      FROM lead_staging)
WHERE n = 1 OR uuid IS NULL
"""


def _curated(spark: SparkSession, target: str) -> DataFrame:
    """The curated table with the file of each row."""
    return read_target(spark, target).select("*", F.col("_metadata.file_path").alias(_FILE))


def _placed(rows: DataFrame) -> DataFrame:
    """Rows read from files, with their file, their place in it and its time of change."""
    found = {_FILE: "file_path", _ROW: "row_index", "_written": "file_modification_time"}
    return rows.select("*", *(F.col(f"_metadata.{x}").alias(name) for name, x in found.items()))


def _complete(spark: SparkSession, target: str, kind: str) -> int:
    """Complete the stopped changes of a kind; returns how many there were."""
    stopped = [x for x in open_changes(spark, storage_path(spark, target)) if x.name.startswith(kind)]
    for change in stopped:
        change.carry_out()
        note = change.note()
        if "staged" in note:
            purge(spark, Snapshot(note["staging"], note["staging_root"], tuple(TableFile(*x) for x in note["staged"])))
        change.close()
    return len(stopped)


def _held_in(spark: SparkSession, target: str, changed: DataFrame) -> Snapshot:
    """The table's files that hold the changed rows."""
    folder = Folder.of(spark, storage_path(spark, target))
    names = {unquote(x[0]) for x in changed.select(_FILE).distinct().collect()}
    prefix = folder.prefix(spark)
    return Snapshot(target, folder.root, tuple(f for f in folder.list(spark) if prefix + f.path in names))


def _replace(change: Change, files: Snapshot, rows: DataFrame) -> None:
    """Replace the files by these rows."""
    change.replace(files.files)
    change.write(rows.select(*TARGET_COLUMNS))
    change.record()
    change.carry_out()
    change.close()


def _rewrite(spark: SparkSession, target: str, kind: str, changed: Callable[[DataFrame], DataFrame], rewritten: Callable[[DataFrame], DataFrame]) -> int:
    """Replace the files that hold the rows `changed` picks from the curated table
    by what `rewritten` makes of their rows. Returns the number of files."""
    if found := _complete(spark, target, kind):
        return found
    files = _held_in(spark, target, changed(_curated(spark, target)))
    if files.files:
        change = Change(spark, storage_path(spark, target), f"{kind}{uuid.uuid4().hex}")
        _replace(change, files, rewritten(files.read(spark, TARGET_SCHEMA)))
    return len(files.files)


def upsert_leads(spark: SparkSession, tables: LeadTables, as_of: datetime | None = None, *, on_step: Callable[[int], None] | None = None) -> None:
    """Load staging as an upsert by lead identifier, then purge what was loaded.

    The newest staged version of a lead replaces the 20 shared columns of its
    curated rows that were modified earlier, and is added if there are none.
    Leads without an identifier are added. A second load of the same rows changes
    nothing else.
    """
    kind = "upsert-"
    if _complete(spark, tables.target, kind):
        return
    finish_changes(spark, storage_path(spark, tables.staging))
    snapshot = take_snapshot(spark, tables.staging)
    require_schema(stored_schema(spark, snapshot), LEAD_SCHEMA)
    clock = RunClock(as_of) if as_of else RunClock.now()
    change = Change(spark, storage_path(spark, tables.target), f"{kind}{uuid.uuid4().hex}")
    loaded = change.keep(promoted_rows(latest_versions(snapshot.read(spark)), read_documents(spark, tables.documents), clock), "leads")

    newer = F.struct(*LEAD_COLUMNS).alias("_newer")
    versions = loaded.where("uuid IS NOT NULL").select(F.col("uuid").alias("_uuid"), F.col("modified_at").alias("_modified"), newer)
    later = F.col("_modified").isNotNull() & (F.col("modified_at").isNull() | (F.col("modified_at") < F.col("_modified")))
    current = _curated(spark, tables.target)
    dates = versions.drop("_newer")
    files = _held_in(spark, tables.target, current.join(dates, F.col("uuid") == F.col("_uuid")).where(later))
    matched = files.read(spark, TARGET_SCHEMA).join(versions, F.col("uuid") == F.col("_uuid"), "left").withColumn("_later", F.coalesce(later, F.lit(False)))
    if files.files:
        change.replace(files.files)
        change.write(matched.select(*(F.when(F.col("_later"), F.col("_newer")[c]).otherwise(F.col(c)).alias(c) if c in LEAD_COLUMNS else F.col(c) for c in TARGET_COLUMNS)))
    change.write(loaded.join(current.select("uuid").distinct(), "uuid", "left_anti").select(*TARGET_COLUMNS))
    require_unchanged(spark, snapshot)
    change.record({"staging": tables.staging, "staging_root": snapshot.root, "staged": [astuple(f) for f in snapshot.files]})
    change.carry_out(on_step)
    purge(spark, snapshot)
    change.close()


def redate_leads(spark: SparkSession, target: str, documents: str, as_of: datetime | None = None) -> int:
    """Correct the meeting dates of curated leads from the document index as it is
    now, by the rules of the staging backfill. Returns the number of files rewritten."""
    clock = RunClock(as_of) if as_of else RunClock.now()
    docs = read_documents(spark, documents)

    def changed(rows: DataFrame) -> DataFrame:
        dated = backfill(rows.select("pdf_url", "meeting_date", _FILE), docs, clock, old_column="_old")
        return dated.where(~F.col("_old").eqNullSafe(F.col("meeting_date")))

    return _rewrite(spark, target, "redate-", changed, lambda rows: backfill(rows, docs, clock))


def remove_repeats(spark: SparkSession, target: str) -> int:
    """Keep one copy of every curated row that occurs several times, compared by
    all columns. Returns the number of files rewritten.

    A digest of each row finds the few that can be repeated; only these are
    compared whole. All copies of a row lie in the files that are rewritten.
    """
    digest = F.xxhash64(*TARGET_COLUMNS, F.array(*(F.col(c).isNull() for c in TARGET_COLUMNS))).alias("_digest")

    def repeated(rows: DataFrame) -> DataFrame:
        return rows.groupBy(digest).agg(F.count("*").alias("_n")).where("_n > 1").select("_digest")

    def changed(rows: DataFrame) -> DataFrame:
        return rows.select(digest, _FILE).join(repeated(rows), "_digest", "left_semi")

    def rewritten(rows: DataFrame) -> DataFrame:
        keyed = rows.select("*", digest)
        twice = repeated(rows)
        return keyed.join(twice, "_digest", "left_anti").unionByName(keyed.join(twice, "_digest", "left_semi").distinct())

    return _rewrite(spark, target, "repeats-", changed, rewritten)


def _superseded(rows: DataFrame) -> DataFrame:
    """(_FILE, _ROW, is_active) of the rows that a newer or equal row of their lead replaces.

    Dates alone decide on most leads. Only rows that share their lead's newest date
    are compared whole, and of equal ones that in the oldest file stays."""
    place = [_FILE, _ROW]
    keyed = rows.withColumn("_lead", strip_nul(F.col("uuid"))).where("_lead IS NOT NULL")
    dated = keyed.groupBy("_lead", "modified_at").agg(F.count("*").alias("_n"))
    lowest = F.lit(-(2**63))
    newest = dated.groupBy("_lead").agg(
        F.max("modified_at").alias("_newest"),
        F.max_by("_n", F.coalesce(F.unix_micros("modified_at"), lowest)).alias("_tied"),
        F.sum("_n").alias("_versions"),
    )
    several = newest.where("_versions > 1")
    dates = keyed.select("_lead", "modified_at", "is_active", *place).join(several, "_lead")
    older = dates.where("NOT modified_at <=> _newest").select(*place, "is_active")
    tied = dates.where("modified_at <=> _newest AND _tied > 1").select(*place, "is_active")

    active = F.when(F.col("is_active"), 2).when(F.col("is_active").isNull(), 1).otherwise(0)
    order = F.struct(*(c for c in TARGET_COLUMNS if c != "is_active"), active.alias("_active"), (-F.unix_millis("_written")).alias("_age"), *place)
    current = keyed.join(tied, place, "left_semi").groupBy("_lead").agg(F.max(order).alias("_current"))
    return older.unionByName(tied.join(current.select(*(f"_current.{x}" for x in place)), place, "left_anti"))


def retire_superseded(spark: SparkSession, target: str) -> int:
    """Deactivate all but the newest curated row of every lead. Ties are broken by
    all columns in turn, where TRUE beats NULL and NULL beats FALSE in is_active;
    of equal rows one stays. Returns the number of files rewritten."""
    kind = "retire-"
    if found := _complete(spark, target, kind):
        return found
    change = Change(spark, storage_path(spark, target), f"{kind}{uuid.uuid4().hex}")
    superseded = _superseded(_placed(read_target(spark, target)))
    retired = change.keep(superseded.where("NOT is_active <=> FALSE").select(_FILE, _ROW), "retired")
    files = _held_in(spark, target, retired)
    if files.files:
        joined = _placed(files.read(spark, TARGET_SCHEMA)).join(retired.withColumn("_retired", F.lit(True)), [_FILE, _ROW], "left")
        _replace(change, files, joined.withColumn("is_active", F.when(F.col("_retired"), F.lit(False)).otherwise(F.col("is_active"))))
    else:
        change.close()
    return len(files.files)


def purge_if_complete(spark: SparkSession, snapshot: Snapshot, expected: DataFrame, found: DataFrame) -> DataFrame:
    """Purge the staging snapshot only if the loaded table holds exactly the
    expected rows, whatever their counts say. Returns the rows that differ."""
    differences = copy_differences(expected, found)
    if differences.isEmpty():
        purge(spark, snapshot)
    else:
        log.warning("staging kept: the curated table differs from what the load should have left")
    return differences
