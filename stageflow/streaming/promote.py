"""Promote staged leads continuously as staging files arrive.

The staging folder is read as a file stream with the declared schema. The
stream's checkpoint records which files were read, and staging files stay in
place; a log in the staging folder tells batch runs and other streams which ones
are loaded.

Each micro-batch is promoted exactly as a batch run does it. `foreachBatch`
delivers a batch again when a run stops before the checkpoint records it, so the
batch is a change to the curated table named after stream and batch: a replay
completes the change if it was stopped, and skips it if it was carried out. What
other writers add or remove meanwhile plays no part in that.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stageflow.functions.dates import RunClock
from stageflow.operators.conform import require_schema
from stageflow.plans.promotion import promoted_rows
from stageflow.schemas import LEAD_SCHEMA, STAGING_SCHEMA
from stageflow.sources.changes import Change, Folder, TableFile, finish_changes
from stageflow.sources.tables import (
    LeadTables,
    Snapshot,
    is_catalog_table,
    loaded_files,
    log_loaded,
    read_documents,
    storage_path,
    stored_schema,
)

log = logging.getLogger(__name__)

def append_once(
    spark: SparkSession, rows: Callable[[], DataFrame], target: str, name: str, on_step: Callable[[int], None] | None = None
) -> bool:
    """Append what `rows` returns to the curated table, once per `name`. Returns
    False, without calling it, when an earlier attempt has written all rows."""
    change = Change(spark, storage_path(spark, target), name)
    if change.done:
        log.info("%s was already appended", name)
        return False
    new = not change.recorded
    if new:
        change.write(rows())
        change.record()
    change.carry_out(on_step)
    change.close()
    return new


def staging_stream(
    spark: SparkSession, staging: str, path_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Staging as a file stream with the declared schema; `staging` is a folder
    or the name of a Parquet table in the catalog."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_catalog_table(spark, staging):
        return reader.table(staging).select(*STAGING_SCHEMA.fieldNames())
    reader = reader.schema(STAGING_SCHEMA)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.parquet(staging)


def promote_stream(
    spark: SparkSession,
    tables: LeadTables,
    checkpoint: str,
    as_of: datetime | None = None,
    *,
    path_glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    on_step: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the incremental promotion of `tables.staging` (a folder of arriving
    files) into `tables.target`. With `available_now` the query processes what
    has arrived and stops; otherwise it triggers every `processing_time`.
    `as_of` fixes the run instant for every micro-batch; without it each
    micro-batch uses the time it starts.

    The document index is read as a static lookup at each micro-batch, so
    documents indexed between triggers are used by later batches; only the
    uploads of paths cited in the micro-batch are aggregated.

    A file that lacks a declared column stops the query with SchemaMismatch, and
    one that holds it with another type can't be read; neither writes anything.
    Spark's file streams know files by name: a file replaced under a name that
    this stream has read is left to the next batch run. `on_step` is called with
    a number while a micro-batch's rows enter the curated table.
    """
    finish_changes(spark, storage_path(spark, tables.staging))
    fixed_clock = RunClock(as_of) if as_of else None
    progress = f"{checkpoint.rstrip('/')}/source"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Each micro-batch is a run: without a fixed as_of it reads the clock.
        clock = fixed_clock or RunClock.now()
        folder = Folder.of(session, storage_path(session, tables.staging))
        arrived = batch.select("_file.file_path", "_file.file_size", F.unix_millis("_file.file_modification_time")).distinct().collect()
        files = {TableFile(unquote(path).removeprefix(folder.prefix(session)), size, at): path for path, size, at in arrived}
        loaded = loaded_files(session, tables.staging)

        def promoted() -> DataFrame:
            new = [f for f in files if f not in loaded]
            if new:
                require_schema(stored_schema(session, Snapshot(tables.staging, folder.root, tuple(new))), LEAD_SCHEMA)
            leads = batch.where(F.col("_file.file_path").isin([files[f] for f in new])).drop("_file")
            # One task may have read a whole file; from here on all tasks share its rows.
            leads = leads.hint("rebalance")
            return promoted_rows(leads, read_documents(session, tables.documents), clock, restrict_lookup=True)

        stream = session.read.json(f"{progress}/metadata").first()["id"]
        append_once(session, promoted, tables.target, f"stream-{stream}-{batch_id}", on_step)
        if not loaded.issuperset(files):
            log_loaded(session, tables.staging, files)

    writer = (
        staging_stream(spark, tables.staging, path_glob, max_files_per_trigger)
        .select("*", F.col("_metadata").alias("_file"))
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", progress)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
