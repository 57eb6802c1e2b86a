"""The promotion and the reports on tables named in the session catalog."""

from __future__ import annotations

import uuid

from stageflow.plans.promotion import promote, rewrite_staging
from stageflow.schemas import STAGING_SCHEMA
from stageflow.sources.tables import LeadTables, is_catalog_table, read_staging, read_target

from .fixtures import AS_OF, NUL, OLD, documents_df, staging_df, target_df


def _catalog_tables(spark) -> LeadTables:
    suffix = uuid.uuid4().hex[:8]
    names = LeadTables(f"lead_staging_{suffix}", f"raw_documents_{suffix}", f"lead_target_{suffix}")
    staging_df(spark).write.saveAsTable(names.staging)
    documents_df(spark).write.saveAsTable(names.documents)
    target_df(spark).write.saveAsTable(names.target)
    return names


def test_names_are_told_apart_from_paths(spark, workdir):
    tables = _catalog_tables(spark)
    assert is_catalog_table(spark, tables.staging)
    assert not is_catalog_table(spark, f"{workdir}/lead_staging")
    assert not is_catalog_table(spark, "no_such_table")


def test_promotion_on_catalog_tables(spark):
    tables = _catalog_tables(spark)
    late = staging_df(spark, [("late", "a.pdf", None, "late row", None, None)])

    def land(step, info):
        if step == "appended":
            late.write.mode("append").saveAsTable(tables.staging)

    report = promote(spark, tables, AS_OF, on_step=land)
    assert (report.source_rows, report.target_before, report.target_after, report.outcome) == (12, 5, 17, "purged")
    assert [r["uuid"] for r in read_staging(spark, tables.staging).collect()] == ["late"]
    assert spark.table(tables.staging).schema == STAGING_SCHEMA
    added = {r["uuid"]: r for r in read_target(spark, tables.target).collect()}
    assert added["e09"]["pdf_url"] == "a.pdf" and added["e09"]["meeting_date"] == OLD


def test_rewrite_on_a_catalog_table(spark):
    tables = _catalog_tables(spark)
    rewrite_staging(spark, tables.staging, tables.documents, AS_OF)
    rows = read_staging(spark, tables.staging).collect()
    assert len(rows) == 12
    assert all(NUL not in (v or "") for r in rows for v in r if isinstance(v, str))


def test_stream_from_and_to_catalog_tables(spark, workdir):
    from stageflow.functions.dates import RunClock
    from stageflow.plans.promotion import promoted_rows
    from stageflow.streaming import promote_stream

    tables = _catalog_tables(spark)
    before = read_target(spark, tables.target).count()
    promote_stream(spark, tables, f"{workdir}/checkpoint", AS_OF).awaitTermination()
    promote_stream(spark, tables, f"{workdir}/checkpoint", AS_OF).awaitTermination()
    target = read_target(spark, tables.target)
    assert target.count() == before + 12
    expected = promoted_rows(staging_df(spark), documents_df(spark), RunClock(AS_OF))
    assert expected.exceptAll(target).isEmpty()


def test_purge_without_late_rows_empties_a_catalog_table(spark):
    tables = _catalog_tables(spark)
    report = promote(spark, tables, AS_OF)
    assert report.outcome == "purged"
    assert read_staging(spark, tables.staging).count() == 0
    assert spark.table(tables.staging).schema == STAGING_SCHEMA
