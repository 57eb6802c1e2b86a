"""Properties of the NUL audit and scrub, checked against plain Python on
generated text (made up for the test, NULs and other control characters
included)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stageflow.operators.quality import audit, audit_total, dirty_rows, nul_cells, scrub
from stageflow.schemas import LEAD_COLUMNS, STAGING_SCHEMA, TEXT_COLUMNS

from .fixtures import STAGED

ALPHABET = st.sampled_from(["\u0000", "a", "B", " ", "\\", "x", "0", "\u0001", "é", "–", "\n"])
CELL = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=6))
ROW = st.tuples(CELL, CELL, CELL)
SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Generated values go into three of the text columns.
COLS = ("title", "pdf_url", "uuid")


def _frame(spark, rows):
    out = []
    for title, pdf_url, uuid in rows:
        values = dict.fromkeys(LEAD_COLUMNS)
        values.update(title=title, pdf_url=pdf_url, uuid=uuid)
        out.append(tuple(values[c] for c in LEAD_COLUMNS) + (STAGED,))
    return spark.createDataFrame(out, STAGING_SCHEMA)


@SETTINGS
@given(rows=st.lists(ROW, max_size=8))
def test_audit_matches_brute_force(spark, rows):
    df = _frame(spark, rows)
    got = audit(df).first().asDict()
    for i, c in enumerate(COLS):
        assert got[f"{c}_bad"] == sum(1 for r in rows if r[i] is not None and "\u0000" in r[i])
    cells = sum(1 for r in rows for v in r if v is not None and "\u0000" in v)
    dirty = sum(1 for r in rows if any(v is not None and "\u0000" in v for v in r))
    assert audit_total(df).first()["dirty_cells"] == cells
    assert tuple(dirty_rows(df).first()) == (dirty, cells)
    assert nul_cells(df).count() == cells
    assert sum(r["nul_count"] for r in nul_cells(df).collect()) == sum(
        v.count("\u0000") for r in rows for v in r if v is not None
    )


@SETTINGS
@given(rows=st.lists(ROW, max_size=8))
def test_scrub_is_exact_and_idempotent(spark, rows):
    df = _frame(spark, rows)
    once = scrub(df)
    got = [tuple(r[c] for c in COLS) for r in once.collect()]
    want = [tuple(None if v is None else v.replace("\u0000", "") for v in r) for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, scrub(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert audit_total(once, TEXT_COLUMNS).first()["dirty_cells"] == 0


# Backfill against a plain-Python version on generated leads and documents.
PATHS = st.sampled_from([None, "a.pdf", "b.pdf", "A.PDF", "a.pdf ", "a\u0000.pdf", "c.pdf"])
INSTANTS = st.sampled_from(
    [None, "2024-06-01 00:00:00", "2025-02-07 15:30:00", "2025-02-07 15:30:00.000001", "2030-01-01 00:00:00", "1970-01-01 00:00:00"]
)


def _expected_backfill(leads, docs, horizon, today):
    latest, indexed = {}, set()
    for path, date in docs:
        if path is None:
            continue
        indexed.add(path)
        if date is not None and (latest.get(path) is None or date > latest[path]):
            latest[path] = date
    out = []
    for uuid, path, old in leads:
        if path is None or path not in indexed:
            out.append((uuid, old, "unmatched"))
        elif latest.get(path) is None:
            out.append((uuid, None, "nulled"))
        elif latest[path] > horizon:
            out.append((uuid, today, "clamped"))
        else:
            out.append((uuid, latest[path], "copied"))
    return out


@SETTINGS
@given(
    leads=st.lists(st.tuples(PATHS, INSTANTS), max_size=10),
    docs=st.lists(st.tuples(PATHS, INSTANTS), max_size=10),
)
def test_backfill_matches_brute_force(spark, leads, docs):
    from collections import Counter
    from datetime import datetime

    from stageflow.functions.dates import RunClock
    from stageflow.operators.backfill import backfill
    from stageflow.schemas import DOCUMENTS_SCHEMA

    from .fixtures import AS_OF

    def parse(v):
        return None if v is None else datetime.fromisoformat(v)

    lead_rows = [(f"u{i}", p, parse(d)) for i, (p, d) in enumerate(leads)]
    doc_rows = [(p, parse(d)) for p, d in docs]
    staging_rows = []
    for uuid, path, date in lead_rows:
        values = dict.fromkeys(LEAD_COLUMNS)
        values.update(uuid=uuid, pdf_url=path, meeting_date=date)
        staging_rows.append(tuple(values[c] for c in LEAD_COLUMNS) + (STAGED,))
    staging = spark.createDataFrame(staging_rows, STAGING_SCHEMA)
    documents = spark.createDataFrame(
        [(i, p, d, "AGY-1", "agenda", 1, 1, STAGED) for i, (p, d) in enumerate(doc_rows)], DOCUMENTS_SCHEMA
    )
    clock = RunClock(AS_OF)
    out = backfill(staging, documents, clock, outcome_column="outcome")
    got = Counter((r["uuid"], r["meeting_date"], r["outcome"]) for r in out.collect())
    want = Counter(
        _expected_backfill(lead_rows, doc_rows, datetime(2025, 2, 7, 15, 30), datetime(2025, 1, 10))
    )
    assert got == want
