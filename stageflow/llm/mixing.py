"""Mixing sources to target weights.

Each source's target is a share of the corpus by weight, held below a number of
copies of the source. Within a source, longer documents can expect more copies.
Every document gets its whole copies for certain, and one more for the remaining
fraction by Pareto order sampling. That ranks documents by the odds of a random number over the
odds of being included, and takes the first ones until their words reach the
target, which gives samples of fixed size with the wanted probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

#: Documents of a source that are ranked together, on average.
RANKED_TOGETHER = 10_000


def word_count(text: Column | str) -> Column:
    """Runs of anything but blanks and control characters 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, *, weights: tuple[float, ...], share: float, most_copies: float) -> DataFrame:
    """(source, source_size, target) for `sizes` (source, source_size).

    Sources in code point order, null last, get the weights in turn. Together
    they share `share` times all sizes by weight, none more than `most_copies`
    times its own size; what one can't take goes to the others by weight. So
    there is a level with target = min(cap, level * weight), and with sources
    ordered by cap / weight it follows from running sums.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    caps = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_copies))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.least(F.sum("source_size").over(everything) * float(share), F.sum("cap").over(everything))
    level = (wanted - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # The first source that the level leaves below its cap fixes it for all after it.
    levels = caps.withColumn("level", F.when(level * F.col("weight") < F.col("cap"), level))
    fixed = F.first("level", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return levels.select("source", "source_size", F.coalesce(F.least(fixed * F.col("weight"), "cap"), "cap").alias("target"))


def _random(seed: int) -> Column:
    return (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _copies(size: str, level: str, most_copies: float, lengths: float) -> Column:
    """The copies that a document is to have on average."""
    size = F.col(size)
    wanted = F.col(level) * F.pow(size.cast("double"), F.lit(float(lengths)))
    return F.when(size > 0, F.least(F.lit(float(most_copies)), wanted)).otherwise(0.0)


def _pareto_rank(copies: Column, seed: int) -> Column:
    """The odds of a document's random number over its odds of one more copy;
    null where whole copies are all it gets."""
    random, chance = _random(seed), copies - F.floor(copies)
    return F.when(chance > 0, (random / (1 - random)) / (chance / (1 - chance)))


def document_levels(sizes: DataFrame, targets: DataFrame, *, most_copies: float, lengths: float) -> DataFrame:
    """(source, source_size, target, level) for `sizes` (source, size, docs).

    A document is to have level * size ** lengths copies, `most_copies` at most,
    and a source's words then add up to its target. Documents of the same size
    count as one row, so a source is as long as it has sizes. If a level leaves
    the longest document that isn't full below the limit, it holds for all.
    """
    power = F.pow(F.col("size").cast("double"), F.lit(float(lengths)))
    each = sizes.where("size > 0").select("source", "size", power.alias("power"), (F.col("size") * F.col("docs")).cast("double").alias("words"))
    each = each.alias("e").join(targets.alias("t"), F.expr("e.source <=> t.source")).select("e.*", "target")
    order = Window.partitionBy("source").orderBy(F.desc("power"), "size")
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) * float(most_copies)
    rest = F.sum(F.col("words") * F.col("power")).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = each.withColumn("level", (F.col("target") - full) / rest)
    fits = F.col("level") * F.col("power") <= float(most_copies)
    found = levels.groupBy("source").agg(F.max_by(F.when(fits, F.col("level")), F.when(fits, F.struct("power", -F.col("size")))).alias("level"))
    # Where no level fits but for rounding, every document is full.
    joined = targets.alias("t").join(found.alias("f"), F.expr("t.source <=> f.source"), "left")
    return joined.select("t.*", F.coalesce("level", F.lit(1e300)).alias("level"))


def source_plan(docs: DataFrame, *, weights: tuple[float, ...], share: float, most_copies: float, lengths: float, seed: int) -> DataFrame:
    """One row per source: source_size, target, level, and `cut`, the largest
    Pareto rank that earns a document one more copy.

    Ranks are put on a scale from 0 to 1 and cut into steps; the words of whole
    steps are summed, and only the step that reaches the target is sorted.
    There, near rank one, steps hold RANKED_TOGETHER documents at most on average.
    """
    docs = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    sizes = stored(docs.groupBy("source", "size").agg(F.count("*").alias("docs")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.ceil(F.sum("docs") / RANKED_TOGETHER).alias("steps"))
    targets = source_targets(sources.select("source", "source_size"), weights=weights, share=share, most_copies=most_copies)
    levels = document_levels(sizes, targets, most_copies=most_copies, lengths=lengths)
    plan = stored(levels.alias("l").join(sources.alias("s"), F.expr("l.source <=> s.source")).select("l.*", "steps"), "source-levels")

    copies = _copies("size", "level", most_copies, lengths)
    ranked = docs.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "d.source", "size", "target", "steps", F.floor(copies).alias("whole"), _pareto_rank(copies, seed).alias("rank")
    )
    step = F.coalesce(F.floor(F.col("rank") / (1 + F.col("rank")) * F.col("steps")), F.lit(-1))
    ranked = ranked.withColumn("step", step)
    # Step -1 holds documents that get whole copies only.
    steps = ranked.groupBy("source", "step").agg(
        F.sum(F.when(F.col("step") >= 0, F.col("size")).otherwise(0)).alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"), F.first("target").alias("target")
    )
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("passed")
    wanted = (F.col("target") - F.sum("certain").over(Window.partitionBy("source"))).alias("wanted")
    last = steps.select("source", "step", "words", passed, wanted).where("step >= 0 AND passed <= wanted AND passed + words > wanted")
    within = Window.partitionBy("d.source", "d.step").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    near = ranked.alias("d").join(last.alias("l"), F.expr("d.source <=> l.source AND d.step = l.step"))
    start = F.col("passed") + F.coalesce(F.sum("size").over(within), F.lit(0))
    reached = near.select("d.source", "rank", (start + F.col("size") / 2 <= F.col("l.wanted")).alias("taken")).groupBy("source").agg(
        F.max(F.when(F.col("taken"), F.col("rank"))).alias("last"), F.min("rank").alias("first")
    )
    # If the step gives no document, the cut lies just before its first one.
    cuts = reached.select("source", F.coalesce("last", F.col("first") * (1 - 2.0**-52)).alias("cut"))
    joined = plan.alias("p").join(cuts.alias("c"), F.expr("p.source <=> c.source"), "left")
    # Without such a step, all ranked documents together just reach the target.
    return stored(joined.select("p.source", "source_size", "target", "level", F.coalesce("cut", F.lit(float("inf"))).alias("cut")), "source-plan")


def mix_sources(
    docs: DataFrame,
    *,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    lengths: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """`docs` (doc_id, text, source and any others) with size, source_size,
    target, copies and taken, which replace columns of these names.

    size counts words; taken is size times the copies in the mix. Within a
    source, the copies a document can expect rise with its size to the power of
    `lengths`: whole documents teach more than fragments. At zero all expect the
    same. The words taken from a source miss its target by at most half a
    document. The same rows and seed give the same mix in any order or
    partitioning. A null source is a source; documents without words, null texts
    included, take nothing; repeated rows share their random number and so their
    copies.
    """
    plan = source_plan(docs.select("doc_id", "text", "source"), weights=weights, share=share, most_copies=most_copies, lengths=lengths, seed=seed)
    sized = docs.drop("source_size", "target", "copies", "taken").withColumn("size", word_count("text"))
    expected = _copies("d.size", "p.level", most_copies, lengths)
    more = F.coalesce(_pareto_rank(expected, seed) <= F.col("p.cut"), F.lit(False)).cast("long")
    mixed = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "d.*", "p.source_size", "p.target", (F.floor(expected) + more).alias("copies")
    )
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by source at weights 5, 2, 1 to 150 % of their words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
