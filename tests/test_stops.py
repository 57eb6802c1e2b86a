"""Runs stopped at every step, files replaced under the same name, copied
folders, and batch and stream runs that take turns on one staging folder."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stageflow.functions.dates import RunClock
from stageflow.plans.promotion import StagingReplaced, promote, promoted_rows, rewrite_staging
from stageflow.schemas import TARGET_COLUMNS
from stageflow.sources.tables import LeadTables, append, read_staging, read_target
from stageflow.streaming import promote_stream
from stageflow.streaming.promote import append_once

from .fixtures import AS_OF, LEAD_CASES, documents_df, staging_df, target_df, write_tables


class Stopped(Exception):
    pass


def stop_at(*steps):
    def hook(step, info=None):
        if step in steps or (step, (info or {}).get("part")) in steps:
            raise Stopped(str(step))

    return hook


def rows(df):
    return Counter(map(tuple, df.select(*TARGET_COLUMNS).collect()))


def promoted(spark, cases=LEAD_CASES):
    return rows(promoted_rows(staging_df(spark, cases), documents_df(spark), RunClock(AS_OF)))


def tables_in(spark, folder, cases=LEAD_CASES):
    return LeadTables.in_folder(write_tables(spark, folder, cases))


def single_file(spark, cases, path, workdir):
    """Write staged rows to exactly this file, replacing it as a producer would."""
    made = f"{workdir}/made-{len(os.listdir(workdir))}"
    staging_df(spark, cases).coalesce(1).write.parquet(made)
    shutil.copy(next(Path(made).glob("part-*.parquet")), f"{path}.new")
    os.replace(f"{path}.new", path)


@pytest.mark.parametrize("step", ["counted_target", "written", ("appended_part", 1), ("appended_part", 2), "appended", "recounted_target"])
def test_resumed_run_loads_each_lead_once(spark, workdir, step):
    tables = tables_in(spark, workdir)
    before = rows(read_target(spark, tables.target))
    with pytest.raises(Stopped):
        promote(spark, tables, AS_OF, first=F.col("uuid") < "e05", on_step=stop_at(step))
    assert spark.read.parquet(tables.staging).count() == 12
    report = promote(spark, tables, AS_OF, resume=True)
    assert (report.source_rows, report.rows_added, report.dirty_cells_before, report.outcome) == (12, 12, 3, "purged")
    assert rows(read_target(spark, tables.target)) == before + promoted(spark)
    assert spark.read.parquet(tables.staging).count() == 0
    assert promote(spark, tables, AS_OF, resume=True).source_rows == 0


def test_replaced_files_and_copied_folders(spark, workdir):
    folder = f"{workdir}/with blank"
    tables = tables_in(spark, folder, cases=[])
    before = rows(read_target(spark, tables.target))
    name = f"{tables.staging}/leads.parquet"
    single_file(spark, LEAD_CASES[:5], name, workdir)
    assert promote(spark, tables, AS_OF).source_rows == 5
    assert spark.read.parquet(tables.staging).count() == 0
    single_file(spark, LEAD_CASES[:5], name, workdir)
    assert promote(spark, tables, AS_OF).source_rows == 5
    shutil.copytree(tables.staging, f"{workdir}/copy")
    moved = LeadTables(f"{workdir}/copy", tables.documents, tables.target)
    assert promote(spark, moved, AS_OF).source_rows == 0
    single_file(spark, LEAD_CASES[5:], f"{workdir}/copy/more.parquet", workdir)
    promote_stream(spark, moved, f"{workdir}/checkpoint", AS_OF).awaitTermination()
    # The stream leaves its files in place; a batch run neither loads nor keeps them.
    assert spark.read.parquet(moved.staging).count() == 7 and read_staging(spark, moved.staging).count() == 0
    assert promote(spark, moved, AS_OF).source_rows == 0
    assert spark.read.parquet(moved.staging).count() == 0
    assert rows(read_target(spark, tables.target)) == before + promoted(spark, LEAD_CASES[:5]) + promoted(spark)


def test_table_of_one_file_is_purged_and_filled_again(spark, workdir):
    tables = tables_in(spark, workdir, cases=[])
    staging = f"{workdir}/inbox.parquet"
    tables = LeadTables(staging, tables.documents, tables.target)
    for cases in (LEAD_CASES[:4], LEAD_CASES[4:]):
        single_file(spark, cases, staging, workdir)
        assert promote(spark, tables, AS_OF).rows_added == len(cases)
        assert os.path.isfile(staging) and spark.read.parquet(staging).count() == 0
    assert read_target(spark, tables.target).count() == 17


def test_file_replaced_during_a_run_stops_it(spark, workdir):
    tables = tables_in(spark, workdir, cases=[])
    name = f"{tables.staging}/leads.parquet"
    single_file(spark, LEAD_CASES[:5], name, workdir)

    def replace(step, info):
        if step == "counted_target":
            single_file(spark, LEAD_CASES[5:], name, workdir)

    with pytest.raises(StagingReplaced):
        promote(spark, tables, AS_OF, on_step=replace)
    assert read_target(spark, tables.target).count() == 5
    assert promote(spark, tables, AS_OF).source_rows == 7


def test_table_overwritten_during_a_run_keeps_staging(spark, workdir):
    tables = tables_in(spark, workdir)

    def overwrite(step, info):
        if step == "appended":
            target_df(spark, 3).write.mode("overwrite").parquet(tables.target)

    report = promote(spark, tables, AS_OF, on_step=overwrite)
    assert (report.target_after, report.outcome) == (3, "count_mismatch")
    assert read_staging(spark, tables.staging).count() == 12
    assert promote(spark, tables, AS_OF, resume=True).rows_added == 12
    assert read_target(spark, tables.target).count() == 15 and read_staging(spark, tables.staging).count() == 0


def test_append_to_an_overwritten_table_is_not_repeated(spark, workdir):
    target = f"{workdir}/target"
    target_df(spark, 5).write.parquet(target)

    def overwrite(step):
        target_df(spark, 3).write.mode("overwrite").parquet(target)

    assert append_once(spark, lambda: target_df(spark, 2), target, "load", overwrite)
    assert not append_once(spark, lambda: target_df(spark, 2), target, "load")
    assert read_target(spark, target).count() == 3


def test_rewrite_stopped_twice_corrects_once(spark, workdir):
    tables = tables_in(spark, f"{workdir}/whole")
    rewrite_staging(spark, tables.staging, tables.documents, AS_OF)
    expected = Counter(map(tuple, read_staging(spark, tables.staging).collect()))
    tables = tables_in(spark, f"{workdir}/stopped")
    for step in ("written", ("replaced_part", 0)):
        with pytest.raises(Stopped):
            rewrite_staging(spark, tables.staging, tables.documents, AS_OF, on_step=stop_at(step))
    rewrite_staging(spark, tables.staging, tables.documents, AS_OF)
    assert Counter(map(tuple, spark.read.parquet(tables.staging).collect())) == expected
    # A stream that starts afterwards reads each lead once.
    promote_stream(spark, tables, f"{workdir}/checkpoint", AS_OF).awaitTermination()
    assert read_target(spark, tables.target).count() == 17


@pytest.mark.parametrize("stop", ["before", 1, "after"])
def test_stream_stopped_while_another_writer_appends(spark, workdir, stop, monkeypatch):
    tables = tables_in(spark, workdir)
    before = rows(read_target(spark, tables.target))
    manual = promoted_rows(staging_df(spark), documents_df(spark), RunClock(AS_OF)).withColumn("more_info", F.lit("manual"))

    def stopped(*args, **kwargs):
        raise Stopped()

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        if stop != 1:
            patched.setattr(f"stageflow.streaming.promote.{'promoted_rows' if stop == 'before' else 'log_loaded'}", stopped)
        promote_stream(spark, tables, f"{workdir}/checkpoint", AS_OF, on_step=stopped if stop == 1 else None).awaitTermination()
    append(manual, tables.target)
    for _ in range(2):
        promote_stream(spark, tables, f"{workdir}/checkpoint", AS_OF).awaitTermination()
    assert rows(read_target(spark, tables.target)) == before + promoted(spark) + rows(manual)


def test_tasks_share_the_rows_of_one_streamed_file(spark, workdir):
    tables = tables_in(spark, workdir, cases=[])
    staging_df(spark).crossJoin(spark.range(500)).drop("id").coalesce(1).write.mode("append").parquet(tables.staging)
    # Else Spark joins the shares of so small a file again.
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joined, "false")
    try:
        promote_stream(spark, tables, f"{workdir}/checkpoint", AS_OF).awaitTermination()
    finally:
        spark.conf.unset(joined)
    added = [r["count"] for r in read_target(spark, tables.target).groupBy(F.input_file_name()).count().collect()]
    assert sum(added) == 6005 and max(added) < 6000
