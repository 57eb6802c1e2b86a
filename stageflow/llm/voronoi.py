"""Exact top-k search by inner product, as a Voronoi nearest neighbour join.

An extra component makes all vectors equally long, so that the largest inner
product belongs to the nearest vector. Pivots divide the vectors into cells.
Summaries of the cells, the distances of the vectors nearest to each pivot, bound
how far a query's k-th neighbour can be; by the triangle inequality that leaves
of each cell a ring of distances to its pivot in which neighbours can lie. A
group of queries gets the vectors in its rings only. They are cut into parts by
distance to their pivot, and each query is solved in the parts it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.vectors import best, matrix, usable

#: Pivots: one for so many vectors, within these limits.
VECTORS_A_PIVOT, FEWEST_PIVOTS, MOST_PIVOTS = 8_192, 32, 512
#: Steps in which distances to a pivot are counted.
STEPS = 256
#: Queries and vectors that meet in one task.
QUERIES_TOGETHER, VECTORS_TOGETHER = 2_048, 32_768
FOUND = "query_id long, rank int, vec_id long, score long"


def _lifted(rows: np.ndarray, reach: float) -> np.ndarray:
    """Vectors with the component that makes each one's squared length `reach`."""
    return np.c_[rows, np.sqrt(np.maximum(reach - (rows**2).sum(axis=1), 0))]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _products(a: np.ndarray, b: np.ndarray, reach: float) -> np.ndarray:
    """Exact inner products of whole numbers, held within 64 bits."""
    if reach < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in a], dtype=object) @ np.array([[int(x) for x in row] for row in b], dtype=object).T
    return np.clip(whole, -(2**63), 2**63 - 1).astype(np.int64)


def _solve(k: int, width: int, reach: float):
    def solve(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        ids, out = vectors["vec_id"].to_numpy(), []
        if len(queries) and len(vectors):
            data = matrix(vectors["vector"], width)
            for start in range(0, len(queries), 64):
                part = queries.iloc[start : start + 64]
                for query, scores in zip(part["query_id"], _products(matrix(part["vector"], width), data, reach), strict=True):
                    others = ids != query
                    own, names = scores[others], ids[others]
                    if len(own) > k:
                        near = own >= np.partition(own, len(own) - k)[len(own) - k]
                        own, names = own[near], names[near]
                    first = np.lexsort((names, -own))[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": names[first], "score": own[first]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return solve


def _groups(counts: dict[int, int], pivots: np.ndarray) -> list[tuple[int, int, int]]:
    """(cell, group, blocks): neighbouring cells together until a group has
    enough queries, and groups with too many in several blocks."""
    left, at, chain = set(range(len(pivots))), 0, []
    while left:
        at = min(left, key=lambda x: (float(((pivots[x] - pivots[at]) ** 2).sum()), x))
        left.remove(at)
        chain.append(at)
    groups: list[list[int]] = [[]]
    for cell in chain:
        if sum(counts.get(x, 0) for x in groups[-1]) >= QUERIES_TOGETHER:
            groups.append([])
        groups[-1].append(cell)
    sizes = [sum(counts.get(x, 0) for x in cells) for cells in groups]
    return [(cell, g, -(-sizes[g] // (2 * QUERIES_TOGETHER)) or 1) for g, cells in enumerate(groups) for cell in cells]


def _parts(steps: list[tuple[int, int, int]]) -> pd.DataFrame:
    """Part and number of shares for each (cell, step, vectors). Neighbouring
    steps make one part while they fit in; a step too large for one part, as
    equal vectors make it, is shared out over several."""
    rows, part, held, shares = [], 0, 0, 1
    for cell, step, count in sorted(steps):
        if held and held + count > VECTORS_TOGETHER:
            part, held = part + shares, 0
        held += count
        shares = -(-held // VECTORS_TOGETHER)
        rows.append((cell, step, part, shares))
    return pd.DataFrame(rows, columns=["cell", "step", "part", "shares"])


def largest_products(vectors: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products.

    Both tables have vec_id and vector, an array of whole numbers as doubles. A
    row with the query's own id is no candidate. Equal scores go by the smaller
    vec_id; with fewer candidates all are returned, without any no rows. Shorter
    vectors count as filled up with zeros. Scores beyond 64 bits are held at the
    limit. Rows with a null vec_id take no part.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.select(F.col("vec_id").cast("long"), "vector").where("vec_id IS NOT NULL") for x in (vectors, queries))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total = vectors.union(queries).agg(F.max(F.size("vector")).alias("width"), F.max(length).alias("reach"), F.count("*").alias("rows")).first()
    wanted = min(max(total["rows"] // VECTORS_A_PIVOT, FEWEST_PIVOTS), MOST_PIVOTS)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).toPandas()
    if not len(sample):
        return spark.createDataFrame([], FOUND)
    width, reach = max(total["width"], 1), total["reach"]
    pivots = _lifted(matrix(sample["vector"], width), reach)
    slack = 1e-6 * np.sqrt(reach) + 1e-6
    # No two vectors of this length are further apart than all steps together.
    step = 2 * np.sqrt(reach) / STEPS + 1e-9

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = _distances(_lifted(matrix(batch["vector"], width), reach), pivots)
            near = away.min(axis=1)
            yield batch.assign(cell=away.argmin(axis=1).astype("int32"), distance=near, step=(near // step).astype("int32"))

    placed = vectors.mapInPandas(place, "vec_id long, vector array<double>, cell int, distance double, step int")

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.sort_values("distance").groupby("cell").head(k + 1)

    # One more than k: the query itself may be among them.
    sums = placed.select("cell", "distance").mapInPandas(nearest, "cell int, distance double")
    summary = sums.groupBy("cell").agg(F.slice(F.sort_array(F.collect_list("distance")), 1, k + 1).alias("near")).toPandas()

    parts = _parts([tuple(row) for row in placed.groupBy("cell", "step").count().collect()])
    reached = parts.groupby(["cell", "part"], as_index=False).agg(first=("step", "min"), last=("step", "max"), shares=("shares", "first"))
    cells, start, end = reached["cell"].to_numpy(), reached["first"].to_numpy() * step, (reached["last"].to_numpy() + 1) * step
    shares = [range(x, x + n) for x, n in zip(reached["part"], reached["shares"], strict=True)]

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (x.iloc[i : i + 256] for x in batches for i in range(0, len(x), 256)):
            rows = matrix(batch["vector"], width)
            away = _distances(np.c_[rows, np.zeros(len(rows))], pivots)
            most = np.hstack([away[:, [cell]] + np.array(near) for cell, near in zip(summary["cell"], summary["near"], strict=True)])
            limit = np.sort(most, axis=1)[:, k][:, None] + slack if most.shape[1] > k else np.full((len(rows), 1), np.inf)
            low, high = away - limit, away + limit
            touched = (low[:, cells] <= end) & (high[:, cells] >= start)
            visits = [sorted({part for i in np.flatnonzero(x) for part in shares[i]}) for x in touched]
            yield batch.assign(cell=away.argmin(axis=1).astype("int32"), low=list(low), high=list(high), parts=visits)

    bounded = queries.mapInPandas(bound, "vec_id long, vector array<double>, cell int, low array<double>, high array<double>, parts array<int>")
    counts = {row["cell"]: row["count"] for row in bounded.groupBy("cell").count().collect()}
    groups = F.broadcast(spark.createDataFrame(_groups(counts, pivots), "cell int, group int, blocks int"))
    grouped = bounded.join(groups, "cell")
    rings = (
        grouped.select("group", "blocks", F.posexplode(F.arrays_zip("low", "high")).alias("cell", "ring"))
        .groupBy("group", "blocks", "cell")
        .agg(F.min("ring.low").alias("low"), F.max("ring.high").alias("high"))
    )
    # At most MOST_PIVOTS squared rings, and STEPS steps for each pivot.
    ringed = placed.join(F.broadcast(rings), "cell").where("distance BETWEEN low AND high")
    needed = ringed.join(F.broadcast(spark.createDataFrame(parts, "cell int, step int, part int, shares int")), ["cell", "step"]).select(
        "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        (F.col("part") + F.pmod(F.xxhash64("vec_id"), F.col("shares"))).cast("int").alias("part"), "vec_id", "vector",
    )
    asking = grouped.select(
        F.col("group").alias("own_group"), F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"),
        F.explode("parts").alias("part"), F.col("vec_id").alias("query_id"), "vector",
    )
    solved = asking.groupBy("own_group", "block", "part").cogroup(needed.groupBy("group", "block", "part")).applyInPandas(_solve(k, width, reach), "query_id long, vec_id long, score long")
    return best(solved, k)


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all
    others, in whole 1024ths."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable("embedding"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    vectors = table.select("vec_id", scaled.alias("vector"))
    return largest_products(vectors, vectors.where("vec_id % 100 = 0"))
