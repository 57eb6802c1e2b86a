"""Declared schemas of the three lead tables and the column groups the job works on.

Tables are read with these schemas rather than inferred ones, so that an empty
staging folder still loads and a drifted file cannot silently change a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 free-text lead columns that are audited for and cleaned of U+0000,
# in the order the audit reports them.
TEXT_COLUMNS: tuple[str, ...] = (
    "resolution_number",
    "status",
    "sector",
    "project",
    "project_value",
    "timeline",
    "stakeholders",
    "associated_companies",
    "other_notes",
    "title",
    "status_standardized",
    "pdf_url",
    "source_timestamp",
    "agency_id",
    "agency_name",
    "link",
    "uuid",
)

_TIMESTAMP_COLUMNS = ("meeting_date", "created_at", "modified_at")


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


def _lead_field(name: str) -> T.StructField:
    return _field(name, T.TimestampType() if name in _TIMESTAMP_COLUMNS else T.StringType())


# The 20 lead columns shared by staging and the curated table, in staging order.
LEAD_COLUMNS: tuple[str, ...] = (
    "resolution_number",
    "status",
    "sector",
    "project",
    "project_value",
    "timeline",
    "stakeholders",
    "source_timestamp",
    "associated_companies",
    "other_notes",
    "agency_id",
    "agency_name",
    "title",
    "link",
    "meeting_date",
    "status_standardized",
    "pdf_url",
    "created_at",
    "modified_at",
    "uuid",
)

# Staging: the 20 lead columns plus the arrival instant, which is never NULL.
STAGING_SCHEMA = T.StructType(
    [_lead_field(c) for c in LEAD_COLUMNS] + [_field("staged_at", T.TimestampType())]
)

# The declared 20-column lead schema that a staging table must carry before a run.
LEAD_SCHEMA = T.StructType([_lead_field(c) for c in LEAD_COLUMNS])

# Curated table: 24 columns in insert order; four are filled later by other processes.
TARGET_COLUMNS: tuple[str, ...] = (
    "resolution_number",
    "status",
    "sector",
    "project",
    "project_value",
    "timeline",
    "stakeholders",
    "source_timestamp",
    "associated_companies",
    "other_notes",
    "agency_id",
    "agency_name",
    "transcript_url",
    "title",
    "link",
    "meeting_date",
    "status_standardized",
    "pdf_url",
    "created_at",
    "modified_at",
    "uuid",
    "more_info",
    "is_active",
    "audio_gcs_path",
)

TARGET_SCHEMA = T.StructType(
    [
        _field(c, T.BooleanType()) if c == "is_active" else _lead_field(c)
        for c in TARGET_COLUMNS
    ]
)

# Values the load sets for the curated-only columns.
TARGET_CONSTANTS: dict[str, object] = {
    "transcript_url": None,
    "more_info": None,
    "is_active": True,
    "audio_gcs_path": None,
}

# Index of uploaded meeting PDFs; several rows may share one storage path.
DOCUMENTS_SCHEMA = T.StructType(
    [
        _field("document_id", T.LongType()),
        _field("uploaded_gcs_path", T.StringType()),
        _field("pdf_date", T.TimestampType()),
        _field("agency_id", T.StringType()),
        _field("doc_type", T.StringType()),
        _field("page_count", T.IntegerType()),
        _field("file_size_bytes", T.LongType()),
        _field("uploaded_at", T.TimestampType()),
    ]
)
