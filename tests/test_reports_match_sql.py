"""Every report with an SQL definition returns the same rows as that SQL on DuckDB,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from stageflow.plans import backfill as bf
from stageflow.plans import backlog as bl
from stageflow.plans import curation as cu
from stageflow.plans import diagnostics as dg
from stageflow.plans import documents as dc
from stageflow.plans import history as hi
from stageflow.plans import promotion as pr
from stageflow.plans import quality as qa

from .compare import assert_same

CASES = [
    (dc.latest_document_date, dc.LATEST_DOCUMENT_DATE_SQL),
    (dc.clamp_future_dates, dc.CLAMP_FUTURE_DATES_SQL),
    (dc.clamped_latest_document_date, dc.CLAMPED_LATEST_DOCUMENT_DATE_SQL),
    (dc.future_dated_documents, dc.FUTURE_DATED_DOCUMENTS_SQL),
    (dc.hidden_by_future_document, dc.HIDDEN_BY_FUTURE_DOCUMENT_SQL),
    (dc.documents_without_leads, dc.DOCUMENTS_WITHOUT_LEADS_SQL),
    (bf.backfill_meeting_dates, bf.BACKFILL_MEETING_DATES_SQL),
    (bf.backfill_outcome_counts, bf.BACKFILL_OUTCOME_COUNTS_SQL),
    (bf.backfill_by_agency, bf.BACKFILL_BY_AGENCY_SQL),
    (bf.backfill_erased_dates, bf.BACKFILL_ERASED_DATES_SQL),
    (bf.backfill_changed_rows, bf.BACKFILL_CHANGED_ROWS_SQL),
    (bf.match_coverage, bf.MATCH_COVERAGE_SQL),
    (bf.match_coverage_stages, bf.MATCH_COVERAGE_STAGES_SQL),
    (bf.unmatched_leads, bf.UNMATCHED_LEADS_SQL),
    (bf.unclamped_future_meeting_dates, bf.UNCLAMPED_FUTURE_MEETING_DATES_SQL),
    (bf.leads_per_pdf, bf.LEADS_PER_PDF_SQL),
    (qa.nul_audit, qa.NUL_AUDIT_SQL),
    (qa.nul_audit_target, qa.NUL_AUDIT_TARGET_SQL),
    (qa.nul_audit_total, qa.NUL_AUDIT_TOTAL_SQL),
    (qa.nul_dirty_rows, qa.NUL_DIRTY_ROWS_SQL),
    (qa.nul_audit_by_agency, qa.NUL_AUDIT_BY_AGENCY_SQL),
    (qa.nul_scrub, qa.NUL_SCRUB_SQL),
    (qa.nul_scrub_report, qa.NUL_SCRUB_REPORT_SQL),
    (qa.nul_cell_locations, qa.NUL_CELL_LOCATIONS_SQL),
    (bl.staging_count, bl.STAGING_COUNT_SQL),
    (bl.target_count, bl.TARGET_COUNT_SQL),
    (bl.staging_repeats, bl.STAGING_REPEATS_SQL),
    (bl.staging_by_agency, bl.STAGING_BY_AGENCY_SQL),
    (bl.target_by_agency, bl.TARGET_BY_AGENCY_SQL),
    (bl.duplicate_leads_in_target, bl.DUPLICATE_LEADS_IN_TARGET_SQL),
    (bl.batch_overlap_with_target, bl.BATCH_OVERLAP_WITH_TARGET_SQL),
    (pr.conform_to_target, pr.CONFORM_TO_TARGET_SQL),
    (pr.promote_batch, pr.PROMOTE_BATCH_SQL),
    (pr.promote_preview, pr.PROMOTE_PREVIEW_SQL),
    (dg.unmatched_path_variants, dg.UNMATCHED_PATH_VARIANTS_SQL),
    (dg.staging_arrivals_by_day, dg.STAGING_ARRIVALS_BY_DAY_SQL),
    (dg.agency_name_variants, dg.AGENCY_NAME_VARIANTS_SQL),
    (dg.restaged_lead_versions, dg.RESTAGED_LEAD_VERSIONS_SQL),
    (dg.documents_per_agency, dg.DOCUMENTS_PER_AGENCY_SQL),
    (dg.target_versions_superseded, dg.TARGET_VERSIONS_SUPERSEDED_SQL),
    (dg.meeting_date_quality, dg.MEETING_DATE_QUALITY_SQL),
    (dg.top_cited_pdfs, dg.TOP_CITED_PDFS_SQL),
    (cu.staged_leads_latest_version, cu.STAGED_LEADS_LATEST_VERSION_SQL),
    (hi.daily_promotion_replay, hi.DAILY_PROMOTION_REPLAY_SQL),
    (hi.lead_version_history, hi.LEAD_VERSION_HISTORY_SQL),
    (hi.trace_leads_to_uploads, hi.TRACE_LEADS_TO_UPLOADS_SQL),
    (hi.project_status_changes, hi.PROJECT_STATUS_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, data_root, folder, query, sql):
    tables_dir = os.path.join(data_root, folder)
    assert_same(query(spark, tables_dir), tables_dir, sql)


ZONE_CASES = [
    (dc.clamp_future_dates, dc.CLAMP_FUTURE_DATES_SQL),
    (bf.backfill_meeting_dates, bf.BACKFILL_MEETING_DATES_SQL),
    (dg.staging_arrivals_by_day, dg.STAGING_ARRIVALS_BY_DAY_SQL),
    (pr.promote_batch, pr.PROMOTE_BATCH_SQL),
    (hi.daily_promotion_replay, hi.DAILY_PROMOTION_REPLAY_SQL),
    (hi.project_status_changes, hi.PROJECT_STATUS_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", ZONE_CASES, ids=[q.__name__ for q, _ in ZONE_CASES])
def test_report_ignores_session_time_zone(spark, data_root, query, sql):
    tables_dir = os.path.join(data_root, "sf0.01")
    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(query(spark, tables_dir), tables_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
