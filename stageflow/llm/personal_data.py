"""Personal data in texts: fixed formats, and identifiers known by their context.

Four formats are found by their patterns. What stands before them ("card
number", "mail me at") then serves to find identifiers that the patterns miss: a
wording is trusted as far as what it introduces is known to be of one kind, and
an unknown value as far as the wordings that introduce it. The two scores are
worked out in turn over the graph of wordings and values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

#: Formats in the order of their listing. A match starts where a run of its
#: characters starts or the last match ended, so no run is tried twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Words with a digit or an at sign: what an unknown identifier may look like.
MAYBE = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++"
#: Groups of digits joined by single blanks, brackets, dots or hyphens, which may
#: be one identifier: (640) 555-0953.
GROUPS = r"(?<!\S)\(?[0-9]++(?:\)?[ .-]?\(?[0-9]++)++(?=\p{P}*+(?:\s|$))"
#: The least that such a value must have in common with a kind to be taken for it.
RESEMBLES = {
    "email": r"@",
    "ip": r"^[^0-9A-Fa-f]*[0-9A-Fa-f]+[.:][0-9A-Fa-f]*[.:]",
    "card": r"^(?:[^0-9]*[0-9]){12}",
    "phone": r"^(?:[^0-9]*[0-9]){7}",
}
#: Characters before a value in which its wording is looked for.
CONTEXT = 80
#: Values of a text that are placed together.
BLOCK = 128
SPAN = "array<struct<start: int, end: int, value: string, before: string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """All numbers so far joined into one, for each number of an array.

    A list that grows by one is copied each time, so blocks of the array are
    worked out by themselves, and then joined with what comes before them.
    """

    def upto(array: Column) -> Column:
        def add(sofar: Column, x: Column) -> Column:
            return F.concat(sofar, F.array(join(F.coalesce(F.get(sofar, F.size(sofar) - 1), F.lit(0)), x)))

        return F.aggregate(array, F.array().cast("array<int>"), add)

    def joined(blocks: Column) -> Column:
        before = upto(F.transform(blocks, lambda x: F.element_at(x, -1)))
        return _bound(before, lambda sums: F.flatten(F.transform(blocks, lambda x, i: F.transform(x, lambda y: join(F.coalesce(F.get(sums, i - 1), F.lit(0)), y)))))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
    return F.when(F.size(numbers) <= BLOCK, upto(numbers)).otherwise(_bound(F.transform(starts, lambda i: upto(F.slice(numbers, i, BLOCK))), joined))


def _matches(text: Column, pattern: str) -> Column:
    """All matches with their place in code points and what stands before them."""

    def placed(found: Column, gaps: Column) -> Column:
        lengths = F.transform(found, lambda x, i: F.length(x) + F.length(gaps[i]))

        def span(value: Column, i: Column, ends: Column) -> Column:
            return F.struct((ends[i] - F.length(value)).alias("start"), ends[i].alias("end"), value.alias("value"), F.right(gaps[i], F.lit(CONTEXT)).alias("before"))

        return _bound(_bound(lengths, lambda x: _running(x, lambda a, b: a + b)), lambda ends: F.transform(found, lambda x, i: span(x, i, ends)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    spans = _bound(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("gaps")), lambda x: placed(x["found"], x["gaps"]))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPAN))


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9."""

    def add(sofar: Column, x: Column) -> Column:
        doubled = x.cast("int") * (1 + sofar["odd"])
        return F.struct((sofar["total"] + doubled - F.when(doubled > 9, 9).otherwise(0)).alias("total"), (1 - sofar["odd"]).alias("odd"))

    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("odd"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda x: x["total"] % 10 == 0)


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _of_kind(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, PATTERNS[kind]), lambda x: _is_valid(kind, x["value"]))
    return F.transform(valid, lambda x: F.struct(F.lit(KINDS.index(kind)).alias("kind"), x["start"], x["end"], x["value"], x["before"]))


def known_formats(text: Column | str) -> Column:
    """The spans of the four formats, by kind and place, with their values.
    Places count code points, the end excluded. A null text has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(*(_of_kind(text, kind) for kind in KINDS))


def _wording(before: Column) -> Column:
    """The last two words of what stands before a value, without punctuation."""
    words = F.regexp_replace(F.lower(before), r"[^\p{L}]+", " ")
    return F.regexp_extract(words, r"(\p{L}+ \p{L}+) ?$", 1)


def trusted_values(uses: DataFrame, *, rounds: int = 3, support: float = 3.0, trust: float = 0.8) -> DataFrame:
    """(value, kind) of unknown values that trusted wordings introduce.

    `uses` has one row per distinct wording, value and kind; kind is null for
    unknown values. Known values have trust 1. In each round a wording's trust
    in a kind is the mean trust of all it introduces, once that adds up to
    `support` values; an unknown value's trust is the chance that not every
    wording before it is wrong. Values resembling no kind are never taken.
    """
    spark = uses.sparkSession
    kinds = spark.createDataFrame([(i, RESEMBLES[k]) for i, k in enumerate(KINDS)], "kind int, looks string")
    total = uses.groupBy("wording").agg(F.countDistinct("value").alias("introduced"))
    unknown = uses.where("kind IS NULL").select("wording", "value")
    scores = uses.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    known = scores
    for _ in range(rounds):
        wordings = (
            uses.select("wording", "value").distinct().join(scores, "value").groupBy("wording", "kind").agg(F.sum("score").alias("sum"))
            .join(total, "wording").where(F.col("sum") >= support)
            .select("wording", "kind", (F.col("sum") / F.col("introduced")).alias("score"))
        )
        found = unknown.join(wordings, "wording").join(F.broadcast(kinds), "kind").where("value RLIKE looks")
        doubt = F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9))))
        learned = stored(found.groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("score")), "trusted-values")
        scores = known.union(learned)
    return learned.where(F.col("score") >= trust).groupBy("value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))


def _apart(spans: Column, taken: Column) -> Column:
    """The spans that share no place with those taken. Of the ones that start
    before a span's end, found by halving the ordered list, none may end within it."""

    def free(x: Column, others: Column, reach: Column) -> Column:
        def halve(sofar: Column, _: Column) -> Column:
            middle = F.shiftright(sofar["low"] + sofar["high"], 1)
            before = F.coalesce(F.get(others, middle)["start"] < x["end"], F.lit(False))
            return F.struct(F.when(before, middle + 1).otherwise(sofar["low"]).alias("low"), F.when(before, sofar["high"]).otherwise(middle).alias("high"))

        steps = F.array_repeat(F.lit(0), F.length(F.bin(F.size(others))))
        earlier = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(others).alias("high")), halve, lambda s: s["low"])
        return F.coalesce(F.get(reach, earlier - 1) <= x["start"], F.lit(True))

    def left(others: Column) -> Column:
        return _bound(_running(F.transform(others, lambda x: x["end"]), F.greatest), lambda reach: F.filter(spans, lambda x: free(x, others, reach)))

    return _bound(F.sort_array(F.transform(taken, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))), left)


def discovered(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, more): spans that only their wording gives away, for
    the texts of `docs` (doc_id, text) that have any."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), known_formats("text").alias("known"), _matches(text, GROUPS).alias("groups"), _matches(text, MAYBE).alias("maybe")
    )
    found = found.where((F.size("known") > 0) | (F.size("maybe") > 0)).withColumn("groups", _apart(F.col("groups"), F.col("known")))
    # Words within a value of several groups are no values of their own.
    places = F.concat(*(F.transform(x, lambda y: F.struct(y["start"].alias("start"), y["end"].alias("end"))) for x in ("known", "groups")))
    free = F.concat("groups", _apart(F.col("maybe"), places))
    unknown = F.transform(free, lambda x: F.struct(F.lit(None).cast("int").alias("kind"), x["start"], x["end"], x["value"], x["before"]))
    spans = found.select("doc_id", "text_hash", F.explode(F.concat("known", unknown)).alias("x")).select(
        "doc_id", "text_hash", "x.kind", "x.start", "x.end", "x.value", _wording(F.col("x.before")).alias("wording")
    )
    spans = stored(spans, "identifiers")
    values = trusted_values(spans.where("wording != ''").select("wording", "value", "kind").distinct())
    more = spans.where("kind IS NULL").drop("kind").join(values, "value").select("doc_id", "text_hash", F.struct("kind", "start", "end").alias("span"))
    return stored(more.groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("more")), "discovered")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with `known`, the spans of the four formats, and `spans`, all
    spans, both sorted by kind (its place in KINDS), start and end.

    Needs doc_id and text; columns named known, spans, more or text_hash are
    replaced. Null and empty texts have no spans; repeated rows have the same.
    """
    more = discovered(docs)
    narrow = F.transform(known_formats("text"), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    kept = docs.drop("known", "spans", "more", "text_hash")
    found = kept.withColumns({"text_hash": F.xxhash64(F.coalesce("text", F.lit(""))), "known": narrow})
    joined = found.alias("d").join(more.alias("m"), F.expr("d.doc_id <=> m.doc_id AND d.text_hash = m.text_hash"), "left")
    spans = F.sort_array(F.concat("known", F.coalesce("more", F.array().cast("array<struct<kind: int, start: int, end: int>>"))))
    return joined.select("d.*", spans.alias("spans")).drop("text_hash")


def masked(text: Column | str, spans: Column | str) -> Column:
    """The text with <EMAIL>, <IP>, <CARD> or <PHONE> in place of its spans.
    Overlapping spans become one, named after the first."""
    text = F.col(text) if isinstance(text, str) else text
    names = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def replaced(x: Column, ends: Column) -> Column:
        def done(i: Column) -> Column:
            return F.coalesce(F.get(ends, i - 1), F.lit(0))

        def block(start: Column) -> Column:
            """The text from the end of the last block's values to the end of this one's."""
            part = F.substring(text, done(start) + 1, ends[F.least(start + BLOCK, F.size(x)) - 1] - done(start))

            def value(y: Column, i: Column, within: Column) -> Column:
                at = done(start + i)
                gap = F.substring(within, at - done(start) + 1, y["start"] - at)
                return F.when(y["start"] >= at, F.concat(gap, F.element_at(names, y["kind"] + 1))).otherwise("")

            return _bound(part, lambda within: F.array_join(F.transform(F.slice(x, start + 1, BLOCK), lambda y, i: value(y, i, within)), ""))

        blocks = F.transform(F.sequence(F.lit(0), F.size(x) - 1, F.lit(BLOCK)), block)
        return F.concat(F.array_join(blocks, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    clean = _bound(ordered, lambda x: _bound(_running(F.transform(x, lambda y: y["end"]), F.greatest), lambda ends: replaced(x, ends)))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def _listed(spans: Column | str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of spans of each format, a digest of them, and
    all spans as kind:start:end."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    kinds = F.transform("known", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(_listed("known").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
