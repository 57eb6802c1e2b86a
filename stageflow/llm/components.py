"""Connected components of an undirected graph of long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in `edges` (columns a, b): component is the
    smallest id reachable from it.

    Every id starts with its own label. A round gives it the smallest label
    among its neighbours, then follows that label's own label, so distances
    shrink by more than half; it ends when no label changes. Loops, repeated
    and reversed edges are allowed, rows with a null end are ignored, and no
    edges give no rows.
    """
    pairs = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    links = stored(pairs.union(pairs.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), "labels")
    while True:
        heard = links.join(labels, links.b == labels.id).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, labels.id == heard.a).select(
            "id", F.col("component").alias("before"), F.least("component", "heard").alias("next")
        )
        onward = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        moved = stored(
            nearer.join(onward, nearer.next == onward.via).select("id", "before", F.least("next", "beyond").alias("component")),
            "labels",
        )
        labels = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return labels
