"""Row counts, repetition and key overlap of lead tables.

Distinct-row counts group on every column, which Spark does as a hash
aggregate with a map-side partial step: exact repeats collapse before the
shuffle, and the grouping treats NULL as equal to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "total_leads") -> DataFrame:
    """One row with the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def repeat_profile(df: DataFrame, key: str = "uuid") -> DataFrame:
    """rows, distinct rows over all columns, distinct non-NULL keys, NULL keys."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("staging_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct(key).alias("distinct_uuids"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_uuids"),
    )


def repeated_keys(df: DataFrame, key: str = "uuid") -> DataFrame:
    """Keys (non-NULL) on two or more rows: copies and distinct versions of the row."""
    per_row = (
        df.where(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("copies") >= 2)
    )


def key_overlap(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Non-NULL keys present on both sides, with their row count on each.

    Both sides are reduced to one row per key before the join, so the join
    moves per-key counts, not rows, and a hot key is a single row.
    """
    lc = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(left_name))
    rc = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(right_name))
    return lc.join(rc, key, "inner")
