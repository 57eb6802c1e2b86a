"""Physical plans: no Python in the hot path, filters and column pruning reach
the Parquet scan, and each audit reads staging once."""

from __future__ import annotations

import os
import re

import pytest

from stageflow.plans import backfill as bf
from stageflow.plans import backlog as bl
from stageflow.plans import documents as dc
from stageflow.plans import promotion as pr
from stageflow.plans import quality as qa


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


ALL = [
    dc.latest_document_date,
    dc.clamp_future_dates,
    dc.hidden_by_future_document,
    dc.documents_without_leads,
    bf.backfill_meeting_dates,
    bf.match_coverage_stages,
    bf.leads_per_pdf,
    qa.nul_audit,
    qa.nul_scrub_report,
    qa.nul_cell_locations,
    bl.staging_repeats,
    bl.duplicate_leads_in_target,
    bl.target_by_agency,
    pr.promote_batch,
    pr.promote_preview,
]


@pytest.mark.parametrize("query", ALL, ids=[q.__name__ for q in ALL])
def test_no_python_udf(spark, tables_dir, query):
    plan = _plan(query(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_future_filter_is_pushed_to_the_scan(spark, tables_dir):
    plan = _plan(dc.future_dated_documents(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(pdf_date), GreaterThan(pdf_date," in plan


def test_audit_reads_only_text_columns_once(spark, tables_dir):
    plan = _plan(qa.nul_audit(spark, tables_dir))
    assert plan.count("FileScan parquet") == 1
    for unused in ("meeting_date", "created_at", "staged_at"):
        assert unused not in plan.split("ReadSchema:")[1]


def test_outcome_counts_prune_lead_columns(spark, tables_dir):
    plan = _plan(bf.backfill_outcome_counts(spark, tables_dir))
    staging_scan = [p for p in plan.split("FileScan parquet")[1:] if "lead_staging" in p][0]
    read_schema = staging_scan.split("ReadSchema:")[1].split("\n")[0]
    assert "other_notes" not in read_schema and "pdf_url" in read_schema


def test_lookup_is_aggregated_before_the_join(spark, tables_dir):
    plan = _plan(bf.backfill_meeting_dates(spark, tables_dir))
    assert re.search(r"partial_max\(pdf_date#\d+\)", plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
