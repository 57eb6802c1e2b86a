"""Small hand-built lead tables covering the backfill, clamp and NUL edge cases.

The rows are made up for the tests. `as_of` is 2025-01-10 15:30:00 UTC, so the
horizon is 2025-02-07 15:30:00 and the day start 2025-01-10 00:00:00.
"""

from __future__ import annotations

from datetime import datetime

from stageflow.schemas import DOCUMENTS_SCHEMA, LEAD_COLUMNS, STAGING_SCHEMA, TARGET_SCHEMA

# Instants are naive datetimes read as UTC: the tests run with TZ=UTC and a
# UTC session, which is also how collected timestamps come back.
AS_OF = datetime(2025, 1, 10, 15, 30)
OLD = datetime(2024, 6, 1)
STAGED = datetime(2025, 1, 9)
NUL = "\u0000"


def ts(*parts) -> datetime:
    return datetime(*parts)


# (uploaded_gcs_path, pdf_date)
DOCUMENT_ROWS = [
    ("a.pdf", ts(2024, 12, 1)),
    ("a.pdf", ts(2024, 12, 20, 9, 45)),
    ("a.pdf", None),
    ("b.pdf", ts(2025, 2, 7, 15, 30)),
    ("c.pdf", ts(2025, 2, 7, 15, 30, 0, 1)),
    ("d.pdf", ts(2024, 11, 1)),
    ("d.pdf", ts(2030, 1, 1)),
    ("e.pdf", None),
    ("f.pdf", ts(1970, 1, 1)),
    (None, ts(2024, 10, 1)),
    ("orphan.pdf", ts(2024, 10, 1)),
]

# (uuid, pdf_url, meeting_date, title, expected meeting_date after the backfill, expected outcome)
LEAD_CASES = [
    ("e01", "a.pdf", OLD, "ok", ts(2024, 12, 20, 9, 45), "copied"),
    ("e02", "a.pdf", None, None, ts(2024, 12, 20, 9, 45), "copied"),
    ("e03", "b.pdf", None, "", ts(2025, 2, 7, 15, 30), "copied"),
    ("e04", "c.pdf", OLD, "ok", ts(2025, 1, 10), "clamped"),
    ("e05", "d.pdf", OLD, "ok", ts(2025, 1, 10), "clamped"),
    ("e06", "e.pdf", OLD, "ok", None, "nulled"),
    ("e07", "none.pdf", OLD, "ok", OLD, "unmatched"),
    ("e08", None, OLD, "ok", OLD, "unmatched"),
    ("e09", "a" + NUL + ".pdf", OLD, NUL + "x" + NUL + "y", OLD, "unmatched"),
    ("e10", "A.PDF", OLD, NUL, OLD, "unmatched"),
    ("e11", "f.pdf", OLD, "\\x00", ts(1970, 1, 1), "copied"),
    ("e11", "f.pdf", OLD, "\\x00", ts(1970, 1, 1), "copied"),
]


def staging_rows(cases=LEAD_CASES):
    rows = []
    for uuid, pdf_url, meeting_date, title, _, _ in cases:
        values = dict.fromkeys(LEAD_COLUMNS)
        values.update(uuid=uuid, pdf_url=pdf_url, meeting_date=meeting_date, title=title, agency_id="AGY-1")
        rows.append(tuple(values[c] for c in LEAD_COLUMNS) + (STAGED,))
    return rows


def document_rows():
    return [(i, p, d, "AGY-1", "agenda", 1, 100, STAGED) for i, (p, d) in enumerate(DOCUMENT_ROWS, start=1)]


def staging_df(spark, cases=LEAD_CASES):
    return spark.createDataFrame(staging_rows(cases), STAGING_SCHEMA)


def documents_df(spark):
    return spark.createDataFrame(document_rows(), DOCUMENTS_SCHEMA)


def target_df(spark, n: int = 5):
    rows = []
    for i in range(n):
        values = {f.name: None for f in TARGET_SCHEMA.fields}
        values.update(uuid=f"t{i:02d}", title="curated", is_active=True, meeting_date=OLD)
        rows.append(tuple(values[f.name] for f in TARGET_SCHEMA.fields))
    return spark.createDataFrame(rows, TARGET_SCHEMA)


def write_tables(spark, folder: str, cases=LEAD_CASES, target_rows: int = 5) -> str:
    """The fixture as a tables folder: <folder>/<table>.parquet directories."""
    staging_df(spark, cases).coalesce(1).write.parquet(f"{folder}/lead_staging.parquet")
    documents_df(spark).coalesce(1).write.parquet(f"{folder}/raw_documents.parquet")
    target_df(spark, target_rows).coalesce(1).write.parquet(f"{folder}/lead_target.parquet")
    return folder
