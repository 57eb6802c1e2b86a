"""License scan of a tree of files.

Statements that speak of a license are compared with the notices and headers of
common licenses, and whole license files also with the full texts, by the cosine
of their TF-IDF weights. A file without a statement of its own has the license
of the nearest directory above it that holds a license file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.license_names import header_templates, text_templates
from stageflow.llm.storage import stored

LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-].*)?$"
SPEAKS_OF_LICENSE = r"(?i)licen[sc]ed?\b|copyright|\b[al]?gpl"
#: Lines that name a holder, which differ between files of one license.
HOLDER = r"(?im)^[^\p{L}\p{N}\n]*+(?:copyright\s*+(?:\(c\)|©|[0-9<]|the regents)|c\) |all rights reserved).*$"
COMMENT = r"(?im)^[ \t]*+(?://+|/\*+|\*+/?|#+|--+|;+|%+|<!--|rem\b)(.*+)$"


def _terms(text: Column | str) -> Column:
    """Words and versions; v2, 2 and 2.0 are the same."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"v\.? ?(?=[0-9])", " "), r"(?:\.0)++(?!\.?[0-9])", "")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]++)*+"), F.lit(0))


def _passages(text: Column) -> Column:
    """Runs of comment lines, and paragraphs of other lines, each as one line."""
    marked = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), COMMENT, "\1$1\2")
    joined = F.regexp_replace(F.regexp_replace(marked, "\2\n\1", " "), "(?<![\2\n])\n(?![ \t]*+[\n\1])", " ")
    return F.split(joined, "[\n\1\2]+")


def _statements(text: Column) -> Column:
    """The lines, sentences and passages that speak of a license."""
    sentences = F.flatten(F.transform(_passages(text), lambda x: F.split(x, r"(?<=[.!?])\s+|(?<=[。！？])")))
    spoken = F.concat(F.split(text, r"\R"), sentences, _passages(F.regexp_replace(text, HOLDER, "")))
    return F.array_distinct(F.transform(F.filter(spoken, lambda x: x.rlike(SPEAKS_OF_LICENSE)), F.trim))


def _directory(path: Column | str) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def match_templates(statements: DataFrame, templates: DataFrame, *, least: float, unseen: float = 1.0) -> DataFrame:
    """(id, license, score): the template nearest to each of `statements` (id,
    text), by the cosine of TF-IDF weights, from `least` on; ties by name.
    `templates` has license and text, and may have several texts of a license.
    How rare a term is, they decide; one that they lack weighs `unseen` times as
    much as the rarest."""
    templates = templates.distinct().withColumn("template", F.xxhash64("license", "text"))
    weights = templates.select("template", F.explode(_terms("text")).alias("term")).groupBy("template", "term").agg(F.count("*").alias("n"))
    n = templates.count()
    rare = weights.groupBy("term").agg((F.log((1 + n) / (1 + F.count("*"))) + 1).alias("idf"))
    weights = weights.join(rare, "term").withColumn("weight", F.col("n") * F.col("idf"))
    lengths = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_length"))
    lengths = lengths.join(templates.select("template", "license"), "template")
    weights = stored(weights.select("template", "term", "weight"), "template-terms")
    counts = statements.select("id", F.explode(_terms("text")).alias("term")).groupBy("id", "term").agg(F.count("*").alias("n"))
    other = (F.log(F.lit(1.0 + n)) + 1) * unseen
    own = stored(counts.join(rare, "term", "left").select("id", "term", (F.col("n") * F.coalesce("idf", other)).alias("own")), "statement-terms")
    own_length = own.groupBy("id").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("own_length"))
    # The terms are dealt by statement, so their many products aren't dealt again.
    products = own.repartition("id").join(F.broadcast(weights), "term").groupBy("id", "template").agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
    score = F.col("product") / F.col("own_length") / F.col("template_length")
    scored = products.join(own_length, "id").join(lengths, "template").select("id", "license", F.round(score, 9).alias("score")).where(F.col("score") >= least)
    # max_by takes the largest score; of equal ones the first name.
    first = scored.groupBy("id", "score").agg(F.min("license").alias("license"))
    return first.groupBy("id").agg(F.max_by("license", "score").alias("license"), F.max("score").alias("score"))


def scan_licenses(files: DataFrame, templates: DataFrame | None = None, texts: DataFrame | None = None, *, least: float = 0.6) -> DataFrame:
    """(path, license, found, score) for every distinct path of `files` (path, text).

    found is `own` for a statement in the file, `directory` for an inherited
    license, which comes without score, and null where no license applies.
    Statements are the lines, sentences, paragraphs and runs of comment lines
    that speak of a license, compared with `templates`, and the whole text of a
    license file, compared with `texts` too (both license, text). The best match
    counts, but one with a full text comes first, as such texts name other
    licenses. Rows without a path are left out, null and empty texts have no
    statement, other columns are ignored.
    """
    spark = files.sparkSession
    templates = templates if templates is not None else spark.createDataFrame(header_templates(), "license string, text string")
    texts = texts if texts is not None else spark.createDataFrame(text_templates(), "license string, text string")
    files = files.where("path IS NOT NULL").select("path", "text")
    is_license = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILE)
    nothing = F.array().cast("array<string>")
    whole = F.when(is_license, F.array(F.regexp_replace("text", HOLDER, ""))).otherwise(nothing)
    spoken = F.when(F.col("text").rlike(SPEAKS_OF_LICENSE), _statements(F.col("text"))).otherwise(nothing)
    parts = F.concat(*(F.transform(x, lambda y: F.struct(F.lit(i).alias("whole"), y.alias("text"))) for x, i in ((spoken, False), (whole, False), (whole, True))))
    statements = files.where("text IS NOT NULL").select("path", F.explode(F.array_distinct(parts)).alias("x")).select("path", "x.*")
    statements = stored(statements.withColumn("id", F.unhex(F.substring(F.sha2("text", 256), 1, 32))), "license-statements")
    # Equal statements are compared once.
    single = statements.select("whole", "id", "text").distinct()
    headers = match_templates(single.where("NOT whole").drop("whole"), templates, least=least, unseen=0.5).withColumn("whole", F.lit(False))
    full = match_templates(single.where("whole").drop("whole"), texts, least=least).withColumn("whole", F.lit(True))
    best = F.max(F.struct("whole", "score", "license")).alias("best")
    matched = statements.select("path", "id", "whole").join(headers.unionByName(full), ["id", "whole"])
    own = stored(matched.groupBy("path").agg(best).select("path", "best.license", "best.score"), "own-licenses")

    paths = stored(files.select("path", _directory("path").alias("directory"), is_license.alias("is_license")).distinct(), "paths")
    holders = paths.where("is_license").join(own, "path").groupBy("directory").agg(F.max(F.struct("score", "license")).alias("held"))
    holders = holders.select(F.col("directory").alias("above"), F.col("held.license").alias("inherited"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = paths.select("directory").distinct().select("directory", F.explode(F.array_union(F.array(F.lit("")), above)).alias("above"))
    nearest = stored(
        ancestors.join(holders, "above").groupBy("directory").agg(F.max_by("inherited", F.length("above")).alias("inherited")), "directory-licenses"
    )
    found = F.when(F.col("license").isNotNull(), "own").when(F.col("inherited").isNotNull(), "directory")
    return paths.join(own, "path", "left").join(nearest, "directory", "left").select(
        "path", F.coalesce("license", "inherited").alias("license"), found.alias("found"), "score"
    )
