"""Shuffling rows into shards by a computed permutation.

Rows get global row numbers in an order that their values alone decide. A
Feistel network permutes these numbers: a number is written as two digits, which
take turns in being shifted by a hash of the other one. The digits reach a
little beyond the number of rows, so a number that lands outside walks on along
its cycle until it is inside. Place p of the new order is slot p // shards of
shard p % shards. That is arithmetic in both directions: the place of any row,
and the row at any place, can be told without a table of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

ROUNDS = 8
#: Rows that are ordered together, on average, when rows are numbered.
NUMBERED_TOGETHER = 100_000
#: Equal rows that are written out together.
COPIES_TOGETHER = 10_000


@dataclass(frozen=True)
class Shuffle:
    """A permutation of the numbers 0 to rows - 1, dealt to shards."""

    rows: int
    shards: int
    seed: int
    #: Steps after which every number is inside again.
    steps: int

    def _digits(self) -> tuple[int, int]:
        high = isqrt(max(self.rows, 1) - 1) + 1
        return high, -(-max(self.rows, 1) // high)

    def _permuted(self, number: Column, backward: bool) -> Column:
        high, low = self._digits()
        rounds = F.array(*(F.lit(i) for i in (reversed(range(ROUNDS)) if backward else range(ROUNDS))))

        def shifted(digit: Column, other: Column, turn: Column, size: int) -> Column:
            by = F.pmod(F.xxhash64(other, turn, F.lit(self.seed)), F.lit(size))
            return F.pmod(digit - by if backward else digit + by, F.lit(size))

        def turned(x: Column, turn: Column) -> Column:
            return F.when(
                turn % 2 == 0, F.struct(shifted(x["high"], x["low"], turn, high).alias("high"), x["low"].alias("low"))
            ).otherwise(F.struct(x["high"].alias("high"), shifted(x["low"], x["high"], turn, low).alias("low")))

        start = F.struct(F.call_function("div", number, F.lit(low)).alias("high"), F.pmod(number, F.lit(low)).alias("low"))
        return F.aggregate(rounds, start, turned, lambda x: x["high"] * low + x["low"])

    def _walked(self, number: Column, backward: bool) -> Column:
        steps = F.array_repeat(F.lit(0), self.steps)

        def step(x: Column, _: Column) -> Column:
            return F.when(x >= self.rows, self._permuted(x, backward)).otherwise(x)

        return F.aggregate(steps, self._permuted(number.cast("long"), backward), step)

    def place(self, number: Column) -> Column:
        """The struct (shard, slot) of a row number."""
        return F.transform(
            F.array(self._walked(number, False)),
            lambda x: F.struct((x % self.shards).cast("int").alias("shard"), F.call_function("div", x, F.lit(self.shards)).alias("slot")),
        )[0]

    def number(self, shard: Column, slot: Column) -> Column:
        """The row number at a slot of a shard."""
        return self._walked(slot * self.shards + shard, True)


def shuffle_of(spark: SparkSession, rows: int, shards: int, seed: int = 0) -> Shuffle:
    """The permutation of `rows` numbers for a seed.

    Fewer numbers than the square root of `rows` lie outside. Those that a walk
    can enter from inside are tried for the steps it takes to get back.
    """
    shuffle = Shuffle(rows, shards, seed, 4)
    high, low = shuffle._digits()
    outside = spark.range(rows, high * low)
    entered = outside.where(shuffle._permuted(F.col("id"), True) < rows)
    while not entered.where(shuffle._walked(F.col("id"), False) >= rows).isEmpty():
        shuffle = Shuffle(rows, shards, seed, shuffle.steps * 4)
    return shuffle


def numbered(df: DataFrame) -> tuple[DataFrame, int]:
    """`df` with a column `row` that counts its rows from 0, and their number.

    The numbers depend on the rows' values only, not on files or partitions.
    Equal rows are counted before they are shuffled, so however many there are,
    they are ordered as one; each gets a number of its own.
    """
    columns = [c for c in df.columns if c != "row"]
    copies = stored(df.groupBy(*columns).agg(F.count("*").alias("_copies")), "row-copies")
    rows = copies.agg(F.coalesce(F.sum("_copies"), F.lit(0))).first()[0]
    bucketed = copies.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(rows // NUMBERED_TOGETHER + 1)))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = bucketed.groupBy("_bucket").agg(F.sum("_copies").alias("_size")).select(
        "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("_bucket").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    first = (F.col("_start") + F.coalesce("_before", F.lit(0))).alias("_first")
    ordered = bucketed.withColumn("_before", F.sum("_copies").over(within)).join(starts, "_bucket").select(*columns, "_copies", first)
    end = F.col("_first") + F.col("_copies") - 1
    blocks = ordered.select(*columns, end.alias("_end"), F.explode(F.sequence("_first", end, F.lit(COPIES_TOGETHER).cast("long"))).alias("_from"))
    last = F.least(F.col("_from") + (COPIES_TOGETHER - 1), "_end")
    return blocks.select(*columns, F.explode(F.sequence("_from", last)).alias("row")), rows


def in_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """`df` with shard (from 0) and slot, which replace columns of these names.

    Shards differ by one row at most, and the slots of each count from 0 without
    gaps. The same rows, number of shards and seed give the same places in any
    order or partitioning. Repeated rows get places of their own; nulls are
    values like others; an empty table stays empty. Columns must be ones that
    Spark can group by.
    """
    rows, count = numbered(df.drop("shard", "slot"))
    place = shuffle_of(df.sparkSession, count, shards, seed).place(F.col("row"))
    return rows.withColumn("_place", place).select(*(c for c in rows.columns if c != "row"), "_place.shard", "_place.slot")


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write the rows of `df` to `path`, a folder for each shard, in the order of slots."""
    placed = in_shards(df, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in eight shuffled shards of equal row counts,
    with its size in bytes and checksum. The number of shards is part of the
    law, so no place is foretold for a ninth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    placed = in_shards(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
