"""URL filter: rules first, then trust spread over the links between hosts.

Hosts that the rules mostly allow are trusted, hosts that they mostly block are
not. Trust flows along links by personalised PageRank from the trusted hosts;
distrust flows against them, from blocked hosts to those that link there. A URL
that no rule fits is blocked if its host has gathered more distrust than trust.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

#: Verdict and rule; a rule is a host with all its subdomains, and a path's start.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def url_part(url: Column | str, part: int) -> Column:
    """The host (1), A-Z in lower case, or the path (2); empty without `://`."""
    found = F.coalesce(F.regexp_extract(url, PARTS, part), F.lit(""))
    return F.translate(found, ascii_uppercase, ascii_lowercase) if part == 1 else found


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule, or null."""
    choices = []
    for verdict, rule in sorted(rules, key=lambda x: (-len(x[1]), x)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
        choices.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*choices, F.lit(None).cast("struct<verdict: string, rule: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from `pages` (host, html)."""
    targets = F.explode(F.transform(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), lambda x: url_part(F.concat(F.lit(":"), x), 1)))
    found = pages.select(F.col("host").alias("source"), targets.alias("target"))
    return found.where("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(seeds: DataFrame, links: DataFrame, *, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """(host, score) by personalised PageRank from `seeds` (host, weight) over
    `links` (source, target, links). What hosts without links hold is lost.

    Scores add up to the seeds' weights, not to one, so that scores spread from
    few seeds and from many can be compared."""
    start = stored(seeds.select("host", F.col("weight").cast("double").alias("score")), "trust")
    if links.isEmpty() or start.isEmpty():
        return start
    out = links.groupBy("source").agg(F.sum("links").alias("out"))
    shares = stored(links.join(out, "source").select("source", "target", (F.col("links") / F.col("out")).alias("share")), "host-links")
    scores, restart = start, start.select("host", (F.col("score") * (1 - damping)).alias("score"))
    for _ in range(rounds):
        passed = shares.join(scores, shares.source == scores.host).select(F.col("target").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        scores = stored(passed.union(restart).groupBy("host").agg(F.sum("score").alias("score")), "trust")
    return scores


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of
    `pages` (page_id, url, html).

    A null URL, or one without `://`, has an empty host and path and fits no
    rule. Hosts without trust or distrust are allowed. Null pages have no links,
    repeated rows each count, and other columns are ignored.
    """
    host, path = url_part("url", 1), url_part("url", 2)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = parts.select("page_id", "host", "path", "fit.rule", "fit.verdict")
    share = [F.avg(F.when(F.col("verdict") == x, 1.0).otherwise(0.0)).alias(x) for x in ("allow", "block")]
    hosts = stored(judged.where("host != ''").groupBy("host").agg(F.count("*").alias("weight"), *share), "hosts")
    links = stored(host_links(parts), "links")
    trust = spread(hosts.where("allow > 0.5").select("host", "weight"), links)
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = spread(hosts.where("block > 0.5").select("host", "weight"), against)
    both = trust.select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust")).union(
        distrust.select("host", F.lit(0.0), F.col("score"))
    )
    scores = stored(both.groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")), "host-scores")
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
