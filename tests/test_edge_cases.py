"""Backfill, clamp, audit and scrub on the hand-built edge cases."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from stageflow.functions.dates import RunClock
from stageflow.operators.backfill import backfill, latest_per_key
from stageflow.operators.quality import audit, audit_total, dirty_rows, nul_cells, scrub
from stageflow.plans import backfill as bf
from stageflow.plans import documents as dc
from stageflow.plans import quality as qa
from stageflow.schemas import TEXT_COLUMNS

from .fixtures import AS_OF, LEAD_CASES, NUL, OLD, documents_df, staging_df, ts, write_tables


def test_clock_horizon_and_day_start():
    clock = RunClock(AS_OF)
    assert clock.horizon.replace(tzinfo=None) == ts(2025, 2, 7, 15, 30)
    assert clock.today.replace(tzinfo=None) == ts(2025, 1, 10)


def test_backfill_gives_expected_dates_and_outcomes(spark):
    out = backfill(staging_df(spark), documents_df(spark), RunClock(AS_OF), outcome_column="outcome")
    got = Counter((r["uuid"], r["meeting_date"], r["outcome"]) for r in out.collect())
    want = Counter((c[0], c[4], c[5]) for c in LEAD_CASES)
    assert got == want


def test_backfill_keeps_columns_and_rows(spark):
    leads = staging_df(spark)
    out = backfill(leads, documents_df(spark), RunClock(AS_OF))
    assert out.columns == leads.columns
    assert out.count() == leads.count()


def test_backfill_is_idempotent_at_a_fixed_instant(spark):
    docs, clock = documents_df(spark), RunClock(AS_OF)
    once = backfill(staging_df(spark), docs, clock)
    twice = backfill(once, docs, clock)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_latest_per_key_keeps_null_group(spark):
    got = {r["uploaded_gcs_path"]: r["latest"] for r in latest_per_key(documents_df(spark), "uploaded_gcs_path", "pdf_date").collect()}
    assert got["a.pdf"] == ts(2024, 12, 20, 9, 45)
    assert got["e.pdf"] is None
    assert got[None] == ts(2024, 10, 1)
    assert len(got) == 8


def test_audit_counts_cells_not_rows(spark):
    row = audit(staging_df(spark)).first().asDict()
    assert row["pdf_url_bad"] == 1 and row["title_bad"] == 2
    assert sum(row.values()) == 3
    assert audit_total(staging_df(spark)).first()["dirty_cells"] == 3
    assert tuple(dirty_rows(staging_df(spark)).first()) == (2, 3)


def test_empty_input_gives_zero_counts(spark):
    empty = staging_df(spark, [])
    assert set(audit(empty).first().asDict().values()) == {0}
    assert audit_total(empty).first()["dirty_cells"] == 0
    assert tuple(dirty_rows(empty).first()) == (0, 0)


def test_scrub_removes_only_nul(spark):
    rows = {r["uuid"]: r for r in scrub(staging_df(spark)).collect()}
    assert rows["e09"]["pdf_url"] == "a.pdf" and rows["e09"]["title"] == "xy"
    assert rows["e10"]["title"] == ""
    assert rows["e11"]["title"] == "\\x00"
    assert rows["e02"]["title"] is None
    assert audit_total(scrub(staging_df(spark))).first()["dirty_cells"] == 0


def test_nul_cells_lists_each_dirty_value(spark):
    cells = sorted((r["uuid"], r["column_name"], r["nul_count"], r["value_chars"]) for r in nul_cells(staging_df(spark)).collect())
    assert cells == [("e09", "pdf_url", 1, 6), ("e09", "title", 2, 4), ("e10", "title", 1, 1)]


def test_reports_on_a_tables_folder(spark, workdir):
    folder = write_tables(spark, workdir)
    stages = bf.match_coverage_stages(spark, folder, AS_OF).first()
    assert tuple(stages) == (6, 7, 8)
    assert bf.match_coverage(spark, folder, AS_OF).first()["updated_count"] == 7
    counts = bf.backfill_outcome_counts(spark, folder, AS_OF).first().asDict()
    assert counts == {"copied": 5, "clamped": 2, "nulled": 1, "unmatched": 4, "staging_rows": 12}
    erased = bf.backfill_erased_dates(spark, folder, AS_OF).collect()
    assert [(r["uuid"], r["meeting_date"]) for r in erased] == [("e06", OLD)]
    reasons = Counter(r["reason"] for r in bf.unmatched_leads(spark, folder, AS_OF).collect())
    assert reasons == {"no_pdf_url": 1, "no_document": 3}
    hidden = dc.hidden_by_future_document(spark, folder, AS_OF).collect()
    assert [(r["uploaded_gcs_path"], r["latest_plausible_date"], r["future_rows"]) for r in hidden] == [
        ("d.pdf", ts(2024, 11, 1), 1)
    ]
    future = {r["uploaded_gcs_path"] for r in dc.future_dated_documents(spark, folder, AS_OF).collect()}
    assert future == {"c.pdf", "d.pdf"}
    without = {r["uploaded_gcs_path"] for r in dc.documents_without_leads(spark, folder).collect()}
    assert without == {"orphan.pdf"}
    report = qa.nul_scrub_report(spark, folder).first()
    assert tuple(report) == (3, True, 0)
    changed = bf.backfill_changed_rows(spark, folder, AS_OF).first()
    assert tuple(changed) == (8, 8)


def test_scrub_report_on_clean_input(spark, workdir):
    clean = [c for c in LEAD_CASES if NUL not in (c[1] or "") + (c[3] or "")]
    folder = write_tables(spark, workdir, clean)
    assert tuple(qa.nul_scrub_report(spark, folder).first()) == (0, False, 0)
    assert len(TEXT_COLUMNS) == 17


def test_restricted_lookup_gives_the_same_rows(spark):
    clock = RunClock(AS_OF)
    full = backfill(staging_df(spark), documents_df(spark), clock, outcome_column="outcome")
    restricted = backfill(staging_df(spark), documents_df(spark), clock, outcome_column="outcome", restrict_lookup=True)
    assert Counter(map(tuple, full.collect())) == Counter(map(tuple, restricted.collect()))


def test_leads_without_a_path_never_match_a_salted_key(spark):
    # A made-up index path that looks like the salt given to leads without a path.
    docs = documents_df(spark).unionByName(
        spark.createDataFrame([(99, f"null-key-{i}", ts(2024, 1, 1), "AGY-1", "agenda", 1, 1, ts(2024, 1, 1)) for i in range(1024)], documents_df(spark).schema)
    )
    out = backfill(staging_df(spark), docs, RunClock(AS_OF), outcome_column="outcome")
    row = out.where("uuid = 'e08'").first()
    assert row["outcome"] == "unmatched" and row["meeting_date"] == OLD


def test_schema_check_reports_drift():
    from pyspark.sql import types as T

    from stageflow.operators.conform import compare_schema
    from stageflow.schemas import LEAD_SCHEMA

    drifted = T.StructType(
        [f for f in LEAD_SCHEMA.fields if f.name not in ("title", "created_at")]
        + [T.StructField("created_at", T.StringType()), T.StructField("Title", T.StringType())]
    )
    verdicts = {r[0]: r[3] for r in compare_schema(drifted, LEAD_SCHEMA)}
    assert verdicts["title"] == "missing"
    assert verdicts["created_at"] == "type_mismatch"
    assert verdicts["Title"] == "extra"
    assert sum(v == "ok" for v in verdicts.values()) == 18


def test_sizing_conf_scales():
    from stageflow.session import sizing_conf

    assert sizing_conf(0)["spark.sql.shuffle.partitions"] == "200"
    assert sizing_conf(100 * 2**40)["spark.sql.shuffle.partitions"] == "409600"
    assert sizing_conf(1000 * 256 * 2**20)["spark.sql.shuffle.partitions"] == "1000"


def test_table_bytes_reads_sizes(spark, workdir):
    from stageflow.session import table_bytes

    folder = write_tables(spark, workdir)
    assert table_bytes(spark, f"{folder}/lead_staging.parquet") > 0
    assert table_bytes(spark, f"{folder}/missing") == 0


def test_operators_take_another_character(spark):
    # Made-up values holding the unit separator U+001F instead of NUL.
    sep = "\u001f"
    cases = [("s1", "a.pdf", OLD, f"x{sep}y{sep}", None, None), ("s2", "b.pdf", OLD, "clean", None, None)]
    df = staging_df(spark, cases)
    assert audit(df, char=sep).first()["title_bad"] == 1
    assert audit(df).first()["title_bad"] == 0
    assert {r["uuid"]: r["title"] for r in scrub(df, char=sep).collect()} == {"s1": "xy", "s2": "clean"}
    assert [(r["uuid"], r["nul_count"]) for r in nul_cells(df, char=sep).collect()] == [("s1", 2)]


def test_scrub_report_warns_if_nul_remains(spark, data_root, monkeypatch, caplog):
    folder = f"{data_root}/odd"
    assert qa.nul_scrub_report(spark, folder).first()["dirty_cells_after"] == 0
    assert not caplog.records
    monkeypatch.setattr(qa, "strip_nul", F.col)
    left = qa.nul_scrub_report(spark, folder).first()
    assert left["dirty_cells_after"] == left["dirty_cells_before"] > 0
    assert "still hold NUL" in caplog.text
