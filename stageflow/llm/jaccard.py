"""Groups of documents whose word shingles overlap, by an exact similarity join.

Two sets of a and b shingles reach the wanted share when they have enough
shingles in common, a number fixed by a + b. The join treats sets by size:

* Small sets list every subset of that size. Two of them are linked exactly if
  they list the same subset, so nothing is left to compare.
* Large sets are filed in inverted lists under the first shingles of a fixed
  global order, as many as guarantee that linked sets meet in a list. The
  order is by frequency, so shared passages come last, which keeps lists short.

A size counts as small while its subsets cost less than its lists. Within a
list, sets are first compared with its center only: the set with the most
shingles from the list's own on, which in a group of near copies is a text with
few edits, as those make rare shingles.
Sets joined that way need no comparison with each other, so a large group of
near copies costs a few rows per copy. Of the sets still apart, those pairs are
compared that can have enough in common from the list's shingle on: in the first
list where two linked sets meet, all that they share is still to come.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.llm.components import components
from stageflow.llm.shingles import mix, shingle_set
from stageflow.llm.storage import stored

#: So many of the most frequent shingles are ordered by their counts, which every
#: task gets in 16 MB; the others count as equally rare.
ORDERED_SHINGLES = 1_000_000
#: Shingles counted together within a task.
COUNTED_AT_ONCE = 4_000_000
#: Texts or pairs whose sets a task holds at once.
HELD_AT_ONCE = 1_000
#: Cost of comparing two sets met in a list, in rows.
COMPARISON_COST = 8


def needed(a, b, percent: int):
    """Common shingles that two sets of a and b need. Works on numbers and columns."""
    total = (a + b) * percent + (99 + percent)
    if isinstance(total, int):
        return total // (100 + percent)
    return F.floor(total / (100 + percent)).cast("int")


def subset_sizes(n: int, percent: int) -> list[int]:
    """How many common shingles a set of n needs with any possible partner."""
    return sorted({needed(n, b, percent) for b in range(-(-n * percent // 100), n * 100 // percent + 1)})


def list_count(n: int, percent: int) -> int:
    """In how many lists a set of n must stand to meet every partner."""
    return n - -(-n * percent // 100) + 1


def largest_small_set(percent: int) -> int:
    """The size up to which listing subsets costs less than lists and comparisons."""
    n = 1
    while sum(comb(n + 1, k) for k in subset_sizes(n + 1, percent)) <= (1 + COMPARISON_COST) * list_count(n + 1, percent):
        n += 1
    return n


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in small batches. The process waits for other tasks afterwards, so
    it gives back the memory that held them."""
    for batch in batches:
        for start in range(0, batch.num_rows, HELD_AT_ONCE):
            yield batch.slice(start, HELD_AT_ONCE)
    batch = None
    pa.default_memory_pool().release_unused()


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def _set_id(shingles: np.ndarray) -> np.uint64:
    return mix(np.array([len(shingles)], dtype=np.uint64) + mix(shingles + np.uint64(1)).sum(dtype=np.uint64))[0]


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit per hash cell: whether it holds an odd number of shingles. Two
    sketches differ in no more bits than their sets differ in shingles."""
    cells = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool)).tobytes()


DESCRIBED = "kind string, doc_id long, n int, set_id long, sketch binary, value long, count long"


def _described(kind: str, length: int, **columns: pa.Array) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "n": pa.int32(), "set_id": pa.int64(), "sketch": pa.binary(), "value": pa.int64(), "count": pa.int64()}
    values = [columns.get(name, pa.nulls(length, of)) for name, of in types.items()]
    return pa.record_batch([pa.array([kind] * length, pa.string()), *values], names=["kind", *types])


def repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The values that several sets hold, and in how many. Empties `sets` and sorts
    in place, so it needs little more memory than the sets took."""
    values = np.concatenate(sets)
    sets.clear()
    values.sort()
    edges = np.flatnonzero(np.diff(np.r_[False, values[1:] == values[:-1], False]))
    start, end = edges[::2], edges[1::2]
    return values[start], end - start + 1


def _describe(words: int, percent: int, small: int):
    """Three kinds of rows: each document's set with its size, id and sketch;
    the subsets that small sets list; and counts of the shingles that are
    frequent among part of the task's documents."""

    def frequent(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, count = repeated(sets)
        return _described("frequent", len(values), value=_signed(values), count=pa.array(count, pa.int64()))

    def subsets(sets: list[np.ndarray]) -> pa.RecordBatch:
        keys, common, ids, sizes = [np.zeros(0, dtype=np.uint64)], [], [], []
        for shingles in sets:
            for k in subset_sizes(len(shingles), percent):
                chosen = np.array(list(combinations(mix(shingles), k)), dtype=np.uint64)
                keys.append(mix(chosen.sum(axis=1, dtype=np.uint64) + np.uint64(k)))
                common += [k] * len(chosen)
                ids += [_set_id(shingles)] * len(chosen)
                sizes += [len(shingles)] * len(chosen)
        return _described(
            "subset", len(ids), n=pa.array(sizes, pa.int32()), set_id=_signed(ids), value=_signed(np.concatenate(keys)), count=pa.array(common, pa.int64())
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, total = [], 0
        for batch in _slices(batches):
            sets = [shingle_set(text, words) for text in _texts(batch)]
            yield _described(
                "document",
                len(sets),
                doc_id=batch.column("doc_id"),
                n=pa.array([len(x) for x in sets], pa.int32()),
                set_id=pa.array([int(_set_id(x).view(np.int64)) if len(x) else None for x in sets], pa.int64()),
                sketch=pa.array([_sketch(x) if len(x) else None for x in sets], pa.binary()),
            )
            yield subsets([x for x in sets if 0 < len(x) <= small])
            for x in sets:
                kept.append(x)
                total += len(x)
                if total >= COUNTED_AT_ONCE:
                    yield frequent(kept)
                    total = 0
        if kept:
            yield frequent(kept)

    return rows


def _entries(words: int, percent: int, smallest: int, frequent):
    """Large sets' places in the inverted lists: (shingle, often, set_id,
    ahead), where ahead counts the set's shingles from this one on."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        for batch in _slices(batches):
            lists, often, ids, ahead = [], [], [], []
            for text in _texts(batch):
                shingles = shingle_set(text, words)
                if len(shingles) < smallest:
                    continue
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                count = np.where(known[at] == shingles, counts[at], 0)
                first = np.argsort(count, kind="stable")[: list_count(len(shingles), percent)]
                lists.append(shingles[first])
                often.append(count[first] > 0)
                ids.append(np.full(len(first), _set_id(shingles)))
                ahead.append(len(shingles) - np.arange(len(first), dtype=np.int32))
            if lists:
                often, ahead = (pa.array(np.concatenate(x)) for x in (often, ahead))
                columns = [_signed(np.concatenate(lists)), often, _signed(np.concatenate(ids)), ahead]
                yield pa.record_batch(columns, names=["shingle", "often", "set_id", "ahead"])

    return rows


def _may_link(percent: int):
    """Keep the pairs whose sketches allow enough common shingles."""

    def fold(bits: np.ndarray, size: int) -> np.ndarray:
        return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sketches = (batch.column(x).to_pylist() for x in ("sketch_a", "sketch_b"))
            sizes = (batch.column(x).to_pylist() for x in ("n_a", "n_b"))
            for x, y, a, b in zip(*sketches, *sizes, strict=True):
                size = min(len(x), len(y))
                apart = fold(np.frombuffer(x, np.uint8), size) ^ fold(np.frombuffer(y, np.uint8), size)
                keep.append(int(np.bitwise_count(apart).sum()) <= a + b - 2 * needed(a, b, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _whole_sets(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [shingle_set(text, words) for text in _texts(batch)]
            sets = [x for x in sets if len(x)]
            yield pa.record_batch([_signed([_set_id(x) for x in sets]), pa.array([x.tobytes() for x in sets], pa.binary())], names=["set_id", "shingles"])

    return rows


def _linked(percent: int):
    """Keep the pairs that have enough shingles in common."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keep = []
            for x, y in zip(batch.column("shingles_a").to_pylist(), batch.column("shingles_b").to_pylist(), strict=True):
                a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(common >= needed(len(a), len(b), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """`pairs` (a, b) with these columns of both sets, suffixed _a and _b."""
    for end in ("a", "b"):
        side = sets.select(F.col("set_id").alias(end), *(F.col(x).alias(f"{x}_{end}") for x in columns))
        pairs = pairs.join(side, end)
    return pairs


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame, *, percent: int, words: int) -> DataFrame:
    """The pairs of set ids (a, b) whose sets are linked. Only the texts of sets
    that pass the sketches are read again."""
    sized = _both(pairs, sets, "n", "sketch").where(needed(F.col("n_a"), F.col("n_b"), percent) <= F.least("n_a", "n_b"))
    close = stored(sized.mapInArrow(_may_link(percent), "a long, b long"), "close-pairs")
    ends = close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct()
    heads = sets.join(ends, "set_id", "left_semi").select(F.col("head").alias("doc_id"))
    texts = docs.join(heads, "doc_id", "left_semi").mapInArrow(_whole_sets(words), "set_id long, shingles binary")
    whole = stored(texts.dropDuplicates(["set_id"]), "compared-sets")
    return stored(_both(close, whole, "shingles").mapInArrow(_linked(percent), "a long, b long"), "links")


def _most_frequent(counts: DataFrame) -> DataFrame:
    """The rows with the largest counts, ORDERED_SHINGLES at most. Counts of a
    quarter of an octave stay together, so there are few sums to look at."""
    counts = counts.withColumn("class", F.floor(F.log2("count") * 4))
    least, room = 1 << 10, ORDERED_SHINGLES
    for row in sorted(counts.groupBy("class").agg(F.count("*").alias("n")).collect(), reverse=True):
        room -= row["n"]
        if room < 0:
            break
        least = row["class"]
    return counts.where(F.col("class") >= least).drop("class")


def shingle_order(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of `counts` (value, count) in ascending order,
    and their counts. They reach the driver as columns, since a million rows would
    fill much of its memory. The first is no shingle's: lookups need at least one."""
    found = _most_frequent(counts).toArrow()
    values, times = (np.r_[np.int64(0), found[x].to_numpy()] for x in ("value", "count"))
    values = values.view(np.uint64)
    order = np.argsort(values)
    return values[order], times[order]


def _lists(entries: DataFrame) -> DataFrame:
    """(shingle, set_id, ahead, center) of the lists that hold several sets.
    Lists of infrequent shingles are short, so each is read whole; those of
    frequent ones are only ever aggregated."""
    each = Window.partitionBy("shingle")
    ends = {"least": F.min("set_id"), "most": F.max("set_id"), "center": F.max(F.struct("ahead", "set_id"))}
    short = entries.where("NOT often").drop("often").withColumns({name: end.over(each) for name, end in ends.items()})
    long = entries.where("often").drop("often").distinct()
    long = long.join(long.groupBy("shingle").agg(*(end.alias(name) for name, end in ends.items())), "shingle")
    lists = short.where("least < most").distinct().unionByName(long.where("least < most"))
    return lists.select("shingle", "set_id", "ahead", F.col("center.set_id").alias("center"))


def _still_apart(lists: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be linked, were not compared yet and are not joined."""
    placed = sets.join(groups, sets.set_id == groups.id, "left").select("set_id", "n", F.coalesce("component", "set_id").alias("part"))
    standing = stored(lists.join(placed, "set_id"), "placed-lists")
    mixed = standing.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    rest = standing.where("set_id != center").join(mixed, "shingle").select("shingle", "set_id", "n", "ahead", "part")
    a, b = rest.alias("a"), rest.alias("b")
    fits = needed(F.col("a.n"), F.col("b.n"), percent) <= F.least("a.ahead", "b.ahead")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.part") != F.col("b.part")) & (F.col("a.set_id") < F.col("b.set_id")) & fits)
    return met.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def jaccard_groups(docs: DataFrame, *, percent: int = 80, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text).

    Two documents are linked when their sets of distinct `words`-word shingles
    have a Jaccard similarity of at least `percent` in a hundred. component_id
    is the smallest doc_id that can be reached over links. A text with fewer
    words is one shingle. A null, empty or blank text has none and is linked
    with nothing: its component is its own doc_id. Repeated rows each give a
    row, and other columns of `docs` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    small = largest_small_set(percent)
    described = stored(docs.mapInArrow(_describe(words, percent, small), DESCRIBED), "sets")
    members = described.where("kind = 'document'").select("doc_id", "n", "set_id")
    sets = stored(
        described.where("kind = 'document' AND set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("head"), F.first("n").alias("n"), F.first("sketch").alias("sketch")),
        "distinct-sets",
    )

    subsets = described.where("kind = 'subset'").select("value", "count", "set_id", "n").distinct()
    least = subsets.groupBy("value", "count").agg(F.min(F.struct("n", "set_id")).alias("least"))
    alike = (
        subsets.join(least, ["value", "count"])
        .where((F.col("set_id") != F.col("least.set_id")) & (needed(F.col("n"), F.col("least.n"), percent) <= F.col("count")))
        .select(F.col("least.set_id").alias("a"), F.col("set_id").alias("b"))
    )

    counts = described.where("kind = 'frequent'").groupBy("value").agg(F.sum("count").alias("count"))
    last = docs.sparkSession.sparkContext.broadcast(shingle_order(counts))
    # The smallest partner of the smallest large set also stands in the lists.
    smallest = -(-(small + 1) * percent // 100)
    entries = stored(docs.mapInArrow(_entries(words, percent, smallest, last), "shingle long, often boolean, set_id long, ahead int"), "entries")
    lists = stored(_lists(entries), "lists")

    to_centers = lists.select(F.col("center").alias("a"), F.col("set_id").alias("b")).where("a != b").distinct()
    links = alike.union(_links(to_centers, docs, sets, percent=percent, words=words))
    groups = components(links)
    more = _links(_still_apart(lists, sets, groups, percent), docs, sets, percent=percent, words=words)
    if not more.isEmpty():
        groups = components(links.union(more))

    headed = sets.join(groups, sets.set_id == groups.id).select("set_id", "component", "head")
    first = headed.groupBy("component").agg(F.min("head").alias("component_id"))
    joined = stored(headed.join(first, "component").select("set_id", "component_id"), "groups")
    placed = sets.join(joined, "set_id", "left").select("set_id", F.coalesce("component_id", "head").alias("component_id"))
    return members.join(placed, "set_id", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five words, similarity 0.8."""
    return jaccard_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
