"""The promotion run, its count guard and purge, the staging rewrite and the
incremental variant, on small tables written to a fresh folder per test."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stageflow.functions.reconcile import reconcile_value
from stageflow.operators.conform import SchemaMismatch, conform
from stageflow.plans.backlog import conform_schema_check, staging_status
from stageflow.plans.promotion import promote, promoted_rows, rewrite_staging
from stageflow.functions.dates import RunClock
from stageflow.schemas import STAGING_SCHEMA, TARGET_COLUMNS, TARGET_SCHEMA
from stageflow.sources.tables import LeadTables, append, read_staging, read_target
from stageflow.streaming import audit_stream, promote_stream

from .fixtures import AS_OF, LEAD_CASES, NUL, OLD, documents_df, staging_df, ts, write_tables


def _tables(spark, folder, cases=LEAD_CASES, target_rows=5) -> LeadTables:
    return LeadTables.in_folder(write_tables(spark, folder, cases, target_rows))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "counts,verdict",
    [
        ((12, 5, 17), "purged"),  # normal run
        ((0, 5, 5), "purged"),  # empty staging
        ((12, 5, 16), "count_mismatch"),  # short load
        ((12, 5, 18), "count_mismatch"),  # another writer
        ((12, None, 17), "unverified"),  # a count is missing
        ((12, 17, 29), "purged"),  # retry after a crash
    ],
)
def test_guard_verdicts(counts, verdict):
    assert reconcile_value(*counts) == verdict


def test_normal_run_appends_and_purges(spark, workdir):
    tables = _tables(spark, workdir)
    # Every path with a lead counts as hot here, so the salted join is exercised.
    report = promote(spark, tables, AS_OF)
    assert (report.source_rows, report.target_before, report.target_after) == (12, 5, 17)
    assert (report.dirty_cells_before, report.dirty_cells_after, report.outcome) == (3, 0, "purged")
    assert read_staging(spark, tables.staging).count() == 0
    assert read_staging(spark, tables.staging).schema == STAGING_SCHEMA
    # The emptied table keeps a schema-bearing file: it reads without a declared schema.
    assert spark.read.parquet(tables.staging).schema == STAGING_SCHEMA
    target = read_target(spark, tables.target)
    assert target.columns == list(TARGET_COLUMNS)
    expected = promoted_rows(staging_df(spark), documents_df(spark), RunClock(AS_OF)).unionByName(
        read_target(spark, tables.target).where(F.col("uuid").startswith("t"))
    )
    assert _rows(target) == _rows(expected)
    added = {r["uuid"]: r for r in target.where(~F.col("uuid").startswith("t")).collect()}
    assert added["e09"]["pdf_url"] == "a.pdf" and added["e09"]["meeting_date"] == OLD
    assert added["e04"]["meeting_date"] == ts(2025, 1, 10)
    assert added["e10"]["title"] == "" and added["e10"]["is_active"] is True
    assert added["e10"]["transcript_url"] is None


def test_empty_staging_passes_the_guard(spark, workdir):
    tables = _tables(spark, workdir, cases=[])
    report = promote(spark, tables, AS_OF)
    assert (report.source_rows, report.rows_added, report.outcome) == (0, 0, "purged")
    assert read_target(spark, tables.target).count() == 5


def test_other_writer_keeps_staging(spark, workdir):
    tables = _tables(spark, workdir)

    def other_writer(step, info):
        if step == "appended":
            append(read_target(spark, tables.target).limit(1), tables.target)

    report = promote(spark, tables, AS_OF, on_step=other_writer)
    assert (report.target_after, report.outcome) == (18, "count_mismatch")
    assert read_staging(spark, tables.staging).count() == 12


def test_retry_after_a_stop_loads_the_batch_twice(spark, workdir):
    tables = _tables(spark, workdir)

    class Stop(Exception):
        pass

    def stop(step, info):
        if step == "appended":
            raise Stop()

    with pytest.raises(Stop):
        promote(spark, tables, AS_OF, on_step=stop)
    assert read_staging(spark, tables.staging).count() == 12
    report = promote(spark, tables, AS_OF)
    assert (report.target_before, report.target_after, report.outcome) == (17, 29, "purged")


def test_late_row_is_kept_for_the_next_run(spark, workdir):
    tables = _tables(spark, workdir)
    late = staging_df(spark, [("late", "a.pdf", None, "late row", None, None)])

    def land(step, info):
        if step == "appended":
            late.write.mode("append").parquet(tables.staging)

    report = promote(spark, tables, AS_OF, on_step=land)
    assert (report.rows_added, report.outcome) == (12, "purged")
    left = read_staging(spark, tables.staging).collect()
    assert [r["uuid"] for r in left] == ["late"]
    second = promote(spark, tables, AS_OF)
    assert (second.rows_added, second.outcome) == (1, "purged")
    assert read_staging(spark, tables.staging).count() == 0


def test_row_landing_just_before_the_purge_is_kept(spark, workdir):
    tables = _tables(spark, f"{workdir}/with blank")
    late = staging_df(spark, [("late", "a.pdf", None, "late row", None, None)])

    def land(step, info):
        if step == "recounted_target":
            late.write.mode("append").parquet(tables.staging)

    assert promote(spark, tables, AS_OF, on_step=land).outcome == "purged"
    assert [r["uuid"] for r in read_staging(spark, tables.staging).collect()] == ["late"]


def test_failed_recount_keeps_staging(spark, workdir, monkeypatch):
    tables = _tables(spark, workdir)
    counts = iter([read_target(spark, tables.target)])
    monkeypatch.setattr("stageflow.plans.promotion.read_target", lambda *_: next(counts))
    report = promote(spark, tables, AS_OF)
    assert (report.target_after, report.rows_added, report.outcome) == (None, None, "unverified")
    assert read_staging(spark, tables.staging).count() == 12


@pytest.mark.parametrize("column", ["title", "meeting_date", "mistyped"])
def test_one_drifted_file_among_several_stops_the_run(spark, workdir, column):
    tables = _tables(spark, workdir)
    drifted = staging_df(spark).limit(1)
    drifted = drifted.withColumn("title", F.lit(1)) if column == "mistyped" else drifted.drop(column)
    # The late name sorts last, so the first file is a good one.
    drifted.coalesce(1).write.parquet(f"{workdir}/drifted")
    Path(tables.staging).mkdir(exist_ok=True)
    shutil.copy(next(Path(f"{workdir}/drifted").glob("part-*.parquet")), f"{tables.staging}/zz-drifted.parquet")
    verdicts = {r["column_name"]: r["verdict"] for r in conform_schema_check(spark, workdir).collect()}
    name, verdict = ("title", "type_mismatch") if column == "mistyped" else (column, "missing")
    assert {k: v for k, v in verdicts.items() if v not in ("ok", "extra")} == {name: verdict}
    with pytest.raises(SchemaMismatch, match=name):
        promote(spark, tables, AS_OF)
    with pytest.raises(SchemaMismatch, match=name):
        rewrite_staging(spark, tables.staging, tables.documents, AS_OF)
    with pytest.raises(StreamingQueryException, match="title" if column == "mistyped" else "SchemaMismatch"):
        promote_stream(spark, tables, f"{workdir}/stream", AS_OF).awaitTermination()
    assert read_target(spark, tables.target).count() == 5


def test_drifted_staging_fails_before_writing(spark, workdir):
    folder = write_tables(spark, workdir, cases=[])
    tables = LeadTables.in_folder(folder)
    drifted = f"{workdir}/drifted"
    staging_df(spark).drop("title").write.parquet(drifted)
    tables = LeadTables(staging=drifted, documents=tables.documents, target=tables.target)
    with pytest.raises(SchemaMismatch):
        promote(spark, tables, AS_OF)
    assert read_target(spark, tables.target).count() == 5
    assert spark.read.parquet(drifted).count() == 12


def test_conform_refuses_missing_columns(spark):
    with pytest.raises(SchemaMismatch):
        conform(staging_df(spark).drop("uuid"), TARGET_SCHEMA)


def test_rewrite_staging_corrects_in_place(spark, workdir):
    tables = _tables(spark, workdir)
    rewrite_staging(spark, tables.staging, tables.documents, AS_OF)
    rows = {r["uuid"]: r for r in read_staging(spark, tables.staging).collect()}
    assert read_staging(spark, tables.staging).count() == 12
    assert rows["e09"]["pdf_url"] == "a.pdf" and rows["e09"]["meeting_date"] == OLD
    assert rows["e06"]["meeting_date"] is None
    assert all(NUL not in (v or "") for r in rows.values() for v in r if isinstance(v, str))
    # A second run matches the cleaned path.
    rewrite_staging(spark, tables.staging, tables.documents, AS_OF)
    rows = {r["uuid"]: r for r in read_staging(spark, tables.staging).collect()}
    assert rows["e09"]["meeting_date"] == ts(2024, 12, 20, 9, 45)


def test_status_reports_unreadable_staging(spark, workdir):
    row = staging_status(spark, f"{workdir}/missing").first()
    assert row["status"] == "error" and row["total_leads"] is None and row["message"]
    tables = _tables(spark, workdir)
    row = staging_status(spark, tables.staging).first()
    assert (row["status"], row["total_leads"]) == ("ready", 12)


def test_stream_loads_each_arrival_once(spark, workdir):
    tables = _tables(spark, workdir, cases=[], target_rows=0)
    arrivals = f"{workdir}/arrivals"
    source = LeadTables(staging=arrivals, documents=tables.documents, target=tables.target)
    checkpoint = f"{workdir}/checkpoint"
    staging_df(spark, LEAD_CASES[:8]).write.mode("append").parquet(arrivals)
    promote_stream(spark, source, checkpoint, AS_OF).awaitTermination()
    staging_df(spark, LEAD_CASES[8:]).write.mode("append").parquet(arrivals)
    promote_stream(spark, source, checkpoint, AS_OF).awaitTermination()
    promote_stream(spark, source, checkpoint, AS_OF).awaitTermination()
    expected = promoted_rows(staging_df(spark), documents_df(spark), RunClock(AS_OF))
    assert _rows(read_target(spark, tables.target)) == _rows(expected)
    assert spark.read.parquet(arrivals).count() == 12


def test_audit_stream_counts_each_file_once(spark, workdir):
    arrivals, out, checkpoint = f"{workdir}/arrivals", f"{workdir}/audit", f"{workdir}/checkpoint"
    staging_df(spark, LEAD_CASES[:9]).write.parquet(arrivals)
    audit_stream(spark, arrivals, out, checkpoint).awaitTermination()
    assert spark.read.parquet(out).first()["title_bad"] == 1
    staging_df(spark, LEAD_CASES[9:]).write.mode("append").parquet(arrivals)
    audit_stream(spark, arrivals, out, checkpoint).awaitTermination()
    audit_stream(spark, arrivals, out, checkpoint).awaitTermination()
    row = spark.read.parquet(out).first()
    assert (row["title_bad"], row["pdf_url_bad"], row["uuid_bad"]) == (2, 1, 0)


def test_status_reports_corrupt_staging(spark, workdir):
    import os

    folder = f"{workdir}/corrupt"
    os.makedirs(folder)
    # Made-up bytes that are not a Parquet file.
    with open(f"{folder}/part-00000.parquet", "wb") as out:
        out.write(b"not a parquet file at all")
    row = staging_status(spark, folder).first()
    assert row["status"] == "error" and row["total_leads"] is None
    assert row["message"].startswith("staging cannot be read")


def test_mistyped_staging_fails_before_writing(spark, workdir):
    folder = write_tables(spark, workdir, cases=[])
    tables = LeadTables.in_folder(folder)
    mistyped = f"{workdir}/mistyped"
    staging_df(spark).withColumn("meeting_date", F.col("meeting_date").cast("string")).write.parquet(mistyped)
    with pytest.raises(SchemaMismatch):
        promote(spark, LeadTables(mistyped, tables.documents, tables.target), AS_OF)
    assert read_target(spark, tables.target).count() == 5


def test_failed_rewrite_leaves_staging_as_it_was(spark, workdir):
    tables = _tables(spark, workdir)
    before = _rows(read_staging(spark, tables.staging))
    with pytest.raises(Exception):
        rewrite_staging(spark, tables.staging, f"{workdir}/no_such_index", AS_OF)
    assert _rows(read_staging(spark, tables.staging)) == before
