"""A whole promotion run on generated tables (made up for the test) against a
plain-Python version of the run."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stageflow.plans.promotion import promote
from stageflow.schemas import DOCUMENTS_SCHEMA, LEAD_COLUMNS, STAGING_SCHEMA, TARGET_COLUMNS, TARGET_SCHEMA, TEXT_COLUMNS
from stageflow.sources.tables import LeadTables, read_staging, read_target

from .fixtures import AS_OF, STAGED

PATHS = st.sampled_from([None, "a.pdf", "b.pdf", "a\u0000.pdf", "c.pdf"])
DATES = st.sampled_from([None, datetime(2024, 6, 1), datetime(2025, 2, 7, 15, 30), datetime(2030, 1, 1)])
TITLES = st.sampled_from([None, "", "\u0000", "x\u0000y", "plain"])
HORIZON, TODAY = datetime(2025, 2, 7, 15, 30), datetime(2025, 1, 10)


def _staging_row(i, path, date, title):
    values = dict.fromkeys(LEAD_COLUMNS)
    values.update(uuid=f"u{i % 3}", pdf_url=path, meeting_date=date, title=title, created_at=STAGED)
    return tuple(values[c] for c in LEAD_COLUMNS) + (STAGED,)


def _expected_added(staging_rows, doc_rows):
    indexed, latest = set(), {}
    for path, date in doc_rows:
        if path is not None:
            indexed.add(path)
            if date is not None and (latest.get(path) is None or date > latest[path]):
                latest[path] = date
    out = []
    for row in staging_rows:
        values = dict(zip(LEAD_COLUMNS, row))
        path = values["pdf_url"]
        if path is not None and path in indexed:
            best = latest.get(path)
            values["meeting_date"] = None if best is None else (TODAY if best > HORIZON else best)
        for c in TEXT_COLUMNS:
            if values[c] is not None:
                values[c] = values[c].replace("\u0000", "")
        values.update(transcript_url=None, more_info=None, is_active=True, audio_gcs_path=None)
        out.append(tuple(values[c] for c in TARGET_COLUMNS))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    leads=st.lists(st.tuples(PATHS, DATES, TITLES), max_size=8),
    docs=st.lists(st.tuples(PATHS, DATES), max_size=6),
    curated=st.integers(min_value=0, max_value=3),
)
def test_promotion_matches_plain_python(spark, leads, docs, curated):
    folder = tempfile.mkdtemp(prefix="stageflow-prop-")
    staging_rows = [_staging_row(i, p, d, t) for i, (p, d, t) in enumerate(leads)]
    doc_rows = list(docs)
    target_rows = [
        tuple({"uuid": f"t{i}", "is_active": True}.get(c) for c in TARGET_COLUMNS) for i in range(curated)
    ]
    tables = LeadTables.in_folder(folder)
    spark.createDataFrame(staging_rows, STAGING_SCHEMA).write.parquet(tables.staging)
    spark.createDataFrame(
        [(i, p, d, "AGY-1", "agenda", 1, 1, STAGED) for i, (p, d) in enumerate(doc_rows)], DOCUMENTS_SCHEMA
    ).write.parquet(tables.documents)
    spark.createDataFrame(target_rows, TARGET_SCHEMA).write.parquet(tables.target)

    report = promote(spark, tables, AS_OF)

    expected = Counter(target_rows) + Counter(_expected_added(staging_rows, doc_rows))
    assert Counter(tuple(r) for r in read_target(spark, tables.target).collect()) == expected
    assert read_staging(spark, tables.staging).count() == 0
    dirty = sum(1 for r in staging_rows for v in r if isinstance(v, str) and "\u0000" in v)
    assert (report.source_rows, report.dirty_cells_before, report.dirty_cells_after) == (len(leads), dirty, 0)
    assert (report.target_before, report.rows_added, report.outcome) == (curated, len(leads), "purged")
