"""Shape leads to a declared schema and check a table against one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stageflow.schemas import TARGET_CONSTANTS, TARGET_SCHEMA

OK = "ok"
MISSING = "missing"
TYPE_MISMATCH = "type_mismatch"
EXTRA = "extra"

SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("expected_type", T.StringType(), True),
        T.StructField("found_type", T.StringType(), True),
        T.StructField("verdict", T.StringType(), False),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def conform(df: DataFrame, schema: T.StructType = TARGET_SCHEMA, constants: dict | None = None) -> DataFrame:
    """Select `schema`'s columns in its order; columns in `constants` get that
    value, typed. Raises instead of filling a missing column with NULL."""
    constants = TARGET_CONSTANTS if constants is None else constants
    missing = [f.name for f in schema.fields if f.name not in constants and f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"columns missing from input: {missing}")
    return df.select(
        *[
            F.lit(constants[f.name]).cast(f.dataType).alias(f.name) if f.name in constants else F.col(f.name)
            for f in schema.fields
        ]
    )


def compare_schema(found: T.StructType, declared: T.StructType) -> list[tuple]:
    """(column_name, expected_type, found_type, verdict) per declared column,
    then per further column. Names compare exactly, case included."""
    found_types = {f.name: f.dataType.simpleString() for f in found.fields}
    rows = []
    for f in declared.fields:
        expected = f.dataType.simpleString()
        got = found_types.get(f.name)
        verdict = MISSING if got is None else (OK if got == expected else TYPE_MISMATCH)
        rows.append((f.name, expected, got, verdict))
    declared_names = {f.name for f in declared.fields}
    rows.extend((f.name, None, found_types[f.name], EXTRA) for f in found.fields if f.name not in declared_names)
    return rows


def check_schema(spark: SparkSession, found: T.StructType, declared: T.StructType) -> DataFrame:
    """The schema comparison as a DataFrame (one row per column)."""
    return spark.createDataFrame(compare_schema(found, declared), SCHEMA_CHECK_SCHEMA)


def require_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch when a declared column is missing or mistyped."""
    bad = [r for r in compare_schema(found, declared) if r[3] in (MISSING, TYPE_MISMATCH)]
    if bad:
        raise SchemaMismatch("staging does not match its declared schema: " + ", ".join(f"{r[0]} {r[3]}" for r in bad))
