"""Audit text columns for NUL characters and remove them.

Every audit is a single scan: all per-column counts are aggregates of one
`agg`, never one action per column, and grouping is by a hash aggregate with
a partial step, so a hot group costs one partial row per task. Each operator
takes the character to look for (`char`, U+0000 by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.functions.text import NUL, dirty_cell_count, has_nul, nul_count, strip_nul
from stageflow.schemas import TEXT_COLUMNS

_DIRTY = "_dirty_cells"


def audit(df: DataFrame, columns=TEXT_COLUMNS, suffix: str = "_bad", char: str = NUL) -> DataFrame:
    """One row: per column, the number of values holding `char`."""
    return df.agg(*[F.count_if(has_nul(c, char)).alias(f"{c}{suffix}") for c in columns])


def audit_total(df: DataFrame, columns=TEXT_COLUMNS, name: str = "dirty_cells", char: str = NUL) -> DataFrame:
    """One row: the number of (row, column) values holding `char`; 0 when empty."""
    return df.agg(F.coalesce(F.sum(dirty_cell_count(columns, char)), F.lit(0)).cast("bigint").alias(name))


def with_dirty_cells(df: DataFrame, columns=TEXT_COLUMNS, name: str = _DIRTY, char: str = NUL) -> DataFrame:
    """Adds the per-row count of values holding `char`."""
    return df.withColumn(name, dirty_cell_count(columns, char))


def dirty_summary_aggs(name: str = _DIRTY):
    """Aggregates over `with_dirty_cells` output: rows, dirty rows, dirty cells."""
    n = F.col(name)
    return [
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_if(n > 0).alias("dirty_rows"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("dirty_cells"),
    ]


def dirty_rows(df: DataFrame, columns=TEXT_COLUMNS, char: str = NUL) -> DataFrame:
    """One row: rows with at least one value holding `char`, and such values."""
    return with_dirty_cells(df, columns, char=char).agg(*dirty_summary_aggs()[1:])


def dirty_by(df: DataFrame, group: str, columns=TEXT_COLUMNS, char: str = NUL) -> DataFrame:
    """Per group value (NULL included): rows, dirty rows and dirty cells."""
    return with_dirty_cells(df, columns, char=char).groupBy(group).agg(*dirty_summary_aggs())


def scrub(df: DataFrame, columns=TEXT_COLUMNS, char: str = NUL) -> DataFrame:
    """Remove every `char` from the given columns; nothing else changes."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: strip_nul(c, char) for c in present})


def nul_cells(df: DataFrame, columns=TEXT_COLUMNS, keep=("uuid", "staged_at"), char: str = NUL) -> DataFrame:
    """One row per NUL-bearing value: the kept columns, column_name,
    nul_count and value_chars (length in characters, NULs included).

    Clean rows are dropped before the 17-way unpivot, so only rows with dirt
    are expanded.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    dirty = F.filter(cells, lambda s: has_nul(s["value"], char))
    exploded = (
        with_dirty_cells(df, columns, char=char)
        .where(F.col(_DIRTY) > 0)
        .select(*keep, F.inline(dirty))
    )
    return exploded.select(
        *keep,
        "column_name",
        nul_count("value", char).alias("nul_count"),
        F.length("value").cast("bigint").alias("value_chars"),
    )
