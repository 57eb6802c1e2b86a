"""How far the sources of a language differ in the words they use.

Every source of a language is a column of word frequencies over the language's
vocabulary. Most words are rare and have the same few counts in many sources, so
the vocabulary is put in an order that brings equal frequencies together, and
columns become runs. Two columns are compared once for every stretch between
their run boundaries, times the stretch's length, instead of word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

#: Letters in lower case, bytes of other characters as they are, blanks for the rest.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Distinct words of a source that a task counts before it hands them on.
COUNTED_TOGETHER = 300_000
SCALE = 1_000_000_000


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences, and documents that hold it."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            terms = list(uses)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * len(terms), pa.string()),
                    "source": pa.array([source] * len(terms), pa.string()),
                    "term": pa.array(terms, pa.binary()).cast(pa.string()),
                    "uses": pa.array(uses.values(), pa.int64()),
                    "docs": pa.array((docs[x] for x in terms), pa.int64()),
                }
            )
        counts.clear()

    waiting = 0
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            terms = text.as_py().translate(_LETTERS).split()
            uses, docs = counts[lang, source]
            waiting -= len(uses)
            uses.update(terms)
            docs.update(set(terms))
            waiting += len(uses)
            if waiting > COUNTED_TOGETHER:
                yield from handed_on()
                waiting = 0
    yield from handed_on()


def share(uses: Column | str, all_uses: Column | str, terms: Column | str) -> Column:
    """A term's smoothed share of all uses in billionths, rounded down, plus one."""
    uses, all_uses = (F.coalesce(x, F.lit(0)).cast("decimal(20,0)") for x in (uses, all_uses))
    terms = (F.col(terms) if isinstance(terms, str) else terms).cast("decimal(18,0)")
    return F.call_function("div", (uses + 2) * F.lit(SCALE), all_uses + terms * 2) + 1


def vocabulary(docs: DataFrame, least_docs: int) -> DataFrame:
    """(lang, term, uses by source) for terms in at least `least_docs` documents of a language."""
    counts = docs.select("lang", "source", "text").mapInArrow(_term_counts, "lang string, source string, term string, uses long, docs long")
    by_source = counts.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    together = F.map_from_entries(F.collect_list(F.struct("source", "uses")))
    return by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), together.alias("uses")).where(F.col("docs") >= least_docs).drop("docs")


def language_sources(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per language: its sources in order, each with its number of term
    uses, the same number over all of them, and the size of the vocabulary."""
    used = terms.select("lang", F.explode("uses").alias("source", "uses")).groupBy("lang", "source").agg(F.sum("uses").alias("uses"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    sources = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0, ["uses"])
    listed = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "uses"))).alias("sources"), F.sum("uses").alias("all_uses"))
    return listed.join(sizes, "lang", "left").fillna(0, ["terms"])


def _run_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances of all pairs of columns over the terms of these batches."""
    found: dict[tuple[str, int, int], int] = defaultdict(int)
    for batch in batches:
        lang = batch["lang"].to_pylist()
        cuts = [i for i in range(len(lang)) if not i or lang[i] != lang[i - 1]] + [len(lang)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            rows = batch.slice(start, end - start)
            columns = rows["shares"].flatten().to_numpy().reshape(end - start, -1).T
            terms = np.r_[0, np.cumsum(rows["terms"].to_numpy())]
            runs = [np.r_[0, np.flatnonzero(np.diff(x)) + 1] for x in columns]
            for i, j in combinations(range(len(columns)), 2):
                bounds = np.union1d(runs[i], runs[j])
                p, q = columns[i][bounds], columns[j][bounds]
                lengths = np.diff(terms[np.r_[bounds, end - start]])
                found[lang[start], i, j] += int(((p - q) * (p - q) // (p + q) * lengths).sum())
    keys = list(found)
    yield pa.RecordBatch.from_pydict(
        {
            "lang": pa.array([x[0] for x in keys], pa.string()),
            "i": pa.array([x[1] for x in keys], pa.int32()),
            "j": pa.array([x[2] for x in keys], pa.int32()),
            "value": pa.array([found[x] for x in keys], pa.int64()),
        }
    )


def source_distances(shares: DataFrame, languages: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every ordered pair of a language's sources.

    Terms with the same share in every source are one row from here on. Sorting
    these rows makes long runs in the first columns and shorter ones after them.
    """
    alike = shares.groupBy("lang", "shares").agg(F.count("*").alias("terms"))
    parts = alike.repartitionByRange("lang", "shares").sortWithinPartitions("lang", "shares")
    sums = parts.mapInArrow(_run_distances, "lang string, i int, j int, value long").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    one = languages.select("lang", F.col("sources.source").alias("sources")).select("lang", "sources", F.posexplode("sources").alias("a", "source"))
    pairs = one.select("lang", "a", "source", F.posexplode("sources").alias("b", "item")).where("a != b")
    keyed = pairs.withColumns({"i": F.least("a", "b"), "j": F.greatest("a", "b")})
    return keyed.join(sums, ["lang", "i", "j"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def telling_terms(shares: DataFrame, most: int) -> DataFrame:
    """(lang, source, item, value, rank) for the terms that set a source apart:
    used there, and with a larger share than in the language as a whole."""
    together = F.aggregate(F.map_values("uses"), F.lit(0).cast("long"), lambda total, x: total + x)
    whole = shares.withColumn("q", share(together, "all_uses", "vocabulary"))
    each = whole.select("lang", "term", "uses", "q", F.inline(F.arrays_zip(F.col("sources.source").alias("source"), F.col("shares").alias("p"))))
    used = each.where(F.col("uses")[F.col("source")].isNotNull() & (F.col("p") > F.col("q")))
    gap = F.col("p") - F.col("q")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    valued = used.select("lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("p") + F.col("q")).alias("value"))
    return valued.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def source_audit(docs: DataFrame, *, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """Per language and source of `docs` (text, lang, source and any others): its
    distance to every other source of the language (part `pair`), and the terms
    that set it apart from the language (part `term`), as (lang, source, part,
    item, value, rank).

    Terms are runs of letters and non-ASCII characters, A-Z in lower case. Null
    texts, languages and sources count as empty strings, and a source without
    terms as one that uses none. Repeated rows count each time. Equal values are
    ranked by item. A language with one source has no pairs; an empty table
    gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = stored(vocabulary(docs, least_docs), "vocabulary")
    languages = stored(language_sources(docs, terms), "language-sources")
    of_source = F.transform("sources", lambda x: share(F.col("uses")[x["source"]], x["uses"], "vocabulary"))
    shares = terms.join(languages.withColumnRenamed("terms", "vocabulary"), "lang").withColumn("shares", of_source)
    pairs = source_distances(shares, languages)
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    parts = ranked.withColumn("part", F.lit("pair")).unionByName(telling_terms(shares, most_terms).withColumn("part", F.lit("term")))
    return parts.select("lang", "source", "part", "item", "value", "rank")


def document_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ within each language."""
    return source_audit(spark.read.parquet(f"{tables_dir}/documents.parquet"))
