"""Approximate nearest neighbours by vantage-point trees.

A tree splits vectors by their distance to a vantage point, half within and half
beyond a radius. One tree over a sample divides the space into regions, whose
vectors form shards of bounded size with a tree each. A search takes a query's
own side of a split first, and the other one only if the triangle inequality
lets it hold something nearer than the best found. `factor` relaxes that: at
two, a side must promise to be twice as near. One is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.vectors import best, matrix, usable

SHARD, QUERIES_TOGETHER, LEAF = 8_192, 2_048, 128
#: Vectors of the sample that fall into one region, and the most that are sampled.
REGION_SAMPLE, MOST_SAMPLED = 16, 32_768
#: More neighbours than asked for are kept until their exact scores are known.
SPARE = 8
#: What rounding can take from the distance of two vectors of length one.
ROUNDING = 1e-7


class VantageTree:
    """A tree over the rows of `points`, searched for many queries at once."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.points, self.leaf = points, leaf
        self.leaves: list[np.ndarray] = []
        self.root = self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray):
        if len(rows) > self.leaf:
            away = np.linalg.norm(self.points[rows] - self.points[rows[0]], axis=1)
            radius = np.median(away)
            inner = away <= radius
            if not inner.all():
                return rows[0], radius, self._split(rows[inner]), self._split(rows[~inner])
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the k nearest points found for each query and their distances,
        -1 and infinity where there are fewer."""
        self.near = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), -1)
        self._visit(self.root, queries, np.arange(len(queries)), factor)
        return self.found, self.near

    def _visit(self, node, queries: np.ndarray, asking: np.ndarray, factor: float) -> None:
        if not len(asking):
            return
        if isinstance(node, int):
            rows = self.leaves[node]
            for part in np.array_split(rows, -(-len(rows) // 1024)):
                away = np.sqrt(np.maximum(2 - 2 * queries[asking] @ self.points[part].T, 0))
                near = np.hstack([self.near[asking], away])
                rows = np.hstack([self.found[asking], np.broadcast_to(part, away.shape)])
                first = np.argsort(near, axis=1, kind="stable")[:, : self.near.shape[1]]
                self.near[asking] = np.take_along_axis(near, first, axis=1)
                self.found[asking] = np.take_along_axis(rows, first, axis=1)
            return
        point, radius, inner, outer = node
        gap = np.linalg.norm(queries[asking] - self.points[point], axis=1) - radius
        for side, other, here in ((inner, outer, gap <= 0), (outer, inner, gap > 0)):
            self._visit(side, queries, asking[here], factor)
            reach = self.near[asking[here], -1] / factor
            self._visit(other, queries, asking[here][np.abs(gap[here]) <= reach + ROUNDING], factor)

    def touched(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that can hold something within `reach` of a
        row of `points`. With a reach of zero that is the row's own leaf."""
        waiting, found = [(self.root, np.arange(len(points)))], []
        while waiting:
            node, rows = waiting.pop()
            if isinstance(node, int):
                found.append((rows, np.full(len(rows), node)))
                continue
            point, radius, inner, outer = node
            gap = np.linalg.norm(points[rows] - self.points[point], axis=1) - radius
            waiting += [(inner, rows[gap <= reach[rows]]), (outer, rows[gap > -reach[rows]])]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _units(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors scaled to length one, by the largest component first, which keeps
    squares within range."""
    rows = matrix(vectors, width)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _search(k: int, width: int, factor: float):
    """Searches shards whose vectors come first, in order, and then their queries.
    Each tree is built once, and the queries pass through it."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, tree = None, [], None
        for batch in batches:
            for name, rows in batch.groupby("shard"):
                if name != shard:
                    shard, parts, tree = name, [], None
                asked = rows[rows["asks"]]
                if len(asked) < len(rows):
                    parts.append(rows[~rows["asks"]])
                if len(asked) and parts and tree is None:
                    vectors = pd.concat(parts)
                    ids, tree = vectors["vec_id"].to_numpy(), VantageTree(_units(vectors["vector"], width), LEAF)
                    parts = [None]
                for start in range(0, len(asked) if tree else 0, QUERIES_TOGETHER):
                    some = asked.iloc[start : start + QUERIES_TOGETHER]
                    units = _units(some["vector"], width)
                    found, _ = tree.search(units, k + 1 + SPARE, factor)
                    query, place = np.nonzero(found >= 0)
                    row = found[query, place]
                    names = pd.DataFrame({"query_id": some["vec_id"].to_numpy()[query], "vec_id": ids[row]})
                    yield names.assign(score=np.einsum("ij,ij->i", units[query], tree.points[row])).query("query_id != vec_id")

    return search


def nearest_by_cosine(vectors: DataFrame, queries: DataFrame, *, k: int = 5, factor: float = 1.25) -> DataFrame:
    """(query_id, rank, vec_id, score): up to k vectors near each query, by cosine.

    Both tables have vec_id and vector, an array of doubles with some component
    other than zero. A row with the query's own id is no candidate; equal scores
    go by the smaller vec_id. Empty tables give no rows, rows with a null vec_id
    take no part, and shorter vectors count as filled up with zeros.

    Regions are drawn from a sample of at most MOST_SAMPLED vectors. Its k + 1
    nearest bound how far a query's neighbours can be, and so which regions it
    visits. A region with many vectors, such as copies, has several shards.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select(F.col("vec_id").cast("long"), "vector").where("vec_id IS NOT NULL") for x in (vectors, queries))
    width = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1
    sampled = min(-(-vectors.count() // SHARD) * REGION_SAMPLE + k, MOST_SAMPLED)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(sampled).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    regions = spark.sparkContext.broadcast(VantageTree(_units(sample["vector"], width), REGION_SAMPLE))

    def placed(asks: bool):
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            tree = regions.value
            for batch in batches:
                for start in range(0, len(batch), QUERIES_TOGETHER):
                    some = batch.iloc[start : start + QUERIES_TOGETHER]
                    units = _units(some["vector"], width)
                    reach = tree.search(units, k + 1, 1)[1][:, -1] / factor + ROUNDING if asks else np.zeros(len(some))
                    row, leaf = tree.touched(units, reach)
                    for part in range(0, len(row), 10_000):
                        yield some.iloc[row[part : part + 10_000]].assign(region=leaf[part : part + 10_000].astype("int32"))

        return place

    schema = "vec_id long, vector array<double>, region int"
    homes = vectors.mapInPandas(placed(False), schema)
    shards, total = [], 0
    for region, count in sorted(map(tuple, homes.groupBy("region").count().collect())):
        parts = -(-count // SHARD)
        shards.append((region, total, parts))
        total += parts
    # At most one row for each vector of the sample.
    shards = F.broadcast(spark.createDataFrame(shards, "region int, first int, parts int"))
    own = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    every = F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1))
    indexed = homes.join(shards, "region").select(own.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector")
    asking = queries.mapInPandas(placed(True), schema).join(shards, "region").select(every.alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector")
    together = indexed.union(asking).repartition(total, "shard").sortWithinPartitions("shard", "asks", "vec_id")
    return best(together.mapInPandas(_search(k, width, factor), "query_id long, vec_id long, score double"), k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable("embedding") & F.exists("embedding", lambda x: x != 0))
    vectors = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0"))
