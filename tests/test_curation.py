"""Jobs that change curated leads, on small tables: what changes, which files are
rewritten, and that a second or restarted run leaves the same rows."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stageflow.operators.compare import copy_differences
from stageflow.plans.curation import latest_versions, purge_if_complete, redate_leads, remove_repeats, retire_superseded, upsert_leads
from stageflow.schemas import STAGING_SCHEMA, TARGET_COLUMNS, TARGET_SCHEMA
from stageflow.sources.tables import LeadTables, read_staging, read_target, take_snapshot

from .fixtures import AS_OF, NUL, OLD, documents_df

LATER = OLD + timedelta(days=1)


def leads(spark, schema, *given):
    """Rows of (uuid, modified_at, title) and, for curated ones, is_active."""
    rows = []
    for uuid, modified, title, *active in given:
        values = {f.name: None for f in schema.fields} | {"uuid": uuid, "modified_at": modified, "title": title, "is_active": (active or [True])[0], "staged_at": OLD}
        rows.append(tuple(values[f.name] for f in schema.fields))
    return spark.createDataFrame(rows, schema)


def tables(spark, folder, staged, *curated):
    """A curated table with a file for each list of rows."""
    found = LeadTables.in_folder(folder)
    documents_df(spark).write.parquet(found.documents)
    leads(spark, STAGING_SCHEMA, *staged).write.parquet(found.staging)
    for rows in curated:
        leads(spark, TARGET_SCHEMA, *rows).coalesce(1).write.mode("append").parquet(found.target)
    return found


def titles(df):
    return Counter((r["uuid"], r["title"], r["is_active"]) for r in df.collect())


def test_latest_version_is_one_whole_row(spark):
    staged = leads(spark, STAGING_SCHEMA, ("a", None, "z"), ("a" + NUL, OLD, "b"), ("a", OLD, "c"), ("a", OLD, "c"), ("a", OLD, None), (None, OLD, "n"), (None, OLD, "n"), ("A", None, None))
    found = latest_versions(staged)
    assert Counter((r["uuid"], r["title"]) for r in found.collect()) == Counter([("a", "c"), (None, "n"), (None, "n"), ("A", None)])
    assert Counter(latest_versions(found).collect()) == Counter(found.collect())


def test_upsert_updates_only_files_with_older_versions(spark, workdir):
    staged = [("a", LATER, "new a"), ("a", OLD, "old a"), ("b", OLD, "same date"), ("c" + NUL, None, "new c"), (None, None, "no id")]
    found = tables(spark, workdir, staged, [("a", OLD, "a", False), ("a", None, "a2")], [("b", OLD, "b"), (None, None, "kept")])
    untouched = {f for f in take_snapshot(spark, found.target).files}
    upsert_leads(spark, found, AS_OF)
    expected = Counter([("a", "new a", False), ("a", "new a", True), ("b", "b", True), (None, "kept", True), ("c", "new c", True), (None, "no id", True)])
    assert titles(read_target(spark, found.target)) == expected
    assert len(untouched & {*take_snapshot(spark, found.target).files}) == 1
    assert spark.read.parquet(found.staging).count() == 0
    leads(spark, STAGING_SCHEMA, *staged).write.mode("append").parquet(found.staging)
    upsert_leads(spark, found, AS_OF)
    assert titles(read_target(spark, found.target)) == expected + Counter([(None, "no id", True)])


@pytest.mark.parametrize("step", [0, 1])
def test_stopped_upsert_is_completed(spark, workdir, step):
    found = tables(spark, workdir, [("a", LATER, "new"), (None, None, "no id")], [("a", OLD, "a")])

    def stop(at):
        if at == step:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        upsert_leads(spark, found, AS_OF, on_step=stop)
    upsert_leads(spark, found, AS_OF)
    assert titles(read_target(spark, found.target)) == Counter([("a", "new", True), (None, "no id", True)])
    assert read_staging(spark, found.staging).count() == 0


def test_repeats_are_removed_exactly(spark, workdir):
    found = tables(spark, workdir, [], [("a", OLD, ""), ("a", OLD, ""), ("a", OLD, None)], [("a", OLD, ""), (None, None, None)], [("b", OLD, "b")])
    assert remove_repeats(spark, found.target) == 2
    assert titles(read_target(spark, found.target)) == Counter([("a", "", True), ("a", None, True), (None, None, True), ("b", "b", True)])
    assert remove_repeats(spark, found.target) == 0


def test_superseded_rows_are_retired_once(spark, workdir):
    found = tables(
        spark, workdir, [], [("a", OLD, "old"), ("a", LATER, "new"), ("a" + NUL, None, "oldest")], [("a", LATER, "new"), (None, None, "x"), (None, None, "x")],
        [("b", OLD, "b", False), ("b", OLD, "b", None), ("b", OLD, "b", True)], [("c", OLD, "c", False), ("d", None, None)],
    )
    assert retire_superseded(spark, found.target) == 3
    expected = [("a", "old", False), ("a", "new", True), ("a" + NUL, "oldest", False), ("a", "new", False), (None, "x", True), (None, "x", True)]
    expected += [("b", "b", False), ("b", "b", False), ("b", "b", True), ("c", "c", False), ("d", None, True)]
    assert titles(read_target(spark, found.target)) == Counter(expected)
    assert retire_superseded(spark, found.target) == 0


def test_the_oldest_of_equal_rows_stays_in_its_file(spark, workdir):
    found = tables(spark, workdir, [], [("a", OLD, "a"), ("b", None, "b")], [("a", OLD, "a"), ("b", None, "b")])
    assert retire_superseded(spark, found.target) == 1
    assert titles(read_target(spark, found.target)) == Counter([("a", "a", True), ("a", "a", False), ("b", "b", True), ("b", "b", False)])


def test_redating_changes_dates_once(spark, workdir):
    found = tables(spark, workdir, [], [("a", OLD, "a")])
    dated = leads(spark, TARGET_SCHEMA, ("b", OLD, "b")).withColumns({"pdf_url": F.lit("a.pdf"), "meeting_date": F.lit(OLD)})
    dated.select(*TARGET_COLUMNS).write.mode("append").parquet(found.target)
    assert redate_leads(spark, found.target, found.documents, AS_OF) == 1
    dates = {r["uuid"]: r["meeting_date"] for r in read_target(spark, found.target).collect()}
    assert dates["a"] is None and dates["b"] not in (None, OLD)
    assert redate_leads(spark, found.target, found.documents, AS_OF) == 0


def test_differing_copies_keep_staging(spark, workdir):
    found = tables(spark, workdir, [("a", OLD, "a")], [("a", OLD, ""), ("a", OLD, ""), ("b", None, None)])
    snapshot, curated = take_snapshot(spark, found.staging), read_target(spark, found.target)
    other = leads(spark, TARGET_SCHEMA, ("a", OLD, ""), ("a", OLD, None), ("b", None, None))
    counts = {(r["title"], r["expected_copies"], r["found_copies"]) for r in purge_if_complete(spark, snapshot, curated, other).collect()}
    assert counts == {("", 2, 1), (None, 0, 1)} and read_staging(spark, found.staging).count() == 1
    assert purge_if_complete(spark, snapshot, curated, curated).isEmpty() and read_staging(spark, found.staging).count() == 0
    assert copy_differences(other.limit(0), other.limit(0)).isEmpty()
