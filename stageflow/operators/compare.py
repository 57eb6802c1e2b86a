"""Compare two tables row by row as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs, with expected_copies and
    found_copies. All columns of `expected` are compared exactly, NULL equal to
    NULL; copies are counted before rows are shuffled."""
    columns = expected.columns
    sides = expected.withColumn("_found", F.lit(0)).unionByName(found.select(*columns).withColumn("_found", F.lit(1)))
    copies = F.count_if(F.col("_found") == 0).alias("expected_copies"), F.count_if(F.col("_found") == 1).alias("found_copies")
    return sides.groupBy(*columns).agg(*copies).where("expected_copies != found_copies")
