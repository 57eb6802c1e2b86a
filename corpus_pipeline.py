"""Documents made ready for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which `run`
writes as Parquet and reads again as the next stage's documents. All but the
last keep the columns of documents.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.llm.jaccard import jaccard_groups
from stageflow.llm.language import UNDETERMINED, fit_languages, identify_languages
from stageflow.llm.mixing import mix_sources
from stageflow.llm.personal_data import find_personal_data, masked
from stageflow.llm.pieces import encode
from stageflow.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Different
    texts that share an id are judged apart; of rows with the same id and text
    one stays."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = stored(jaccard_groups(keyed.select(F.col("_key").alias("doc_id"), "text")), "near-copies").withColumnRenamed("doc_id", "_key")
    others = groups.where("_key != component_id").select("_key", "component_id").distinct()
    members = others.union(others.select("component_id", "component_id").distinct())
    named = stored(members.join(keyed.select("_key", "doc_id"), "_key"), "group-members")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
    dropped = named.join(first, "component_id").where(F.col("_key") != F.col("first._key")).select("_key")
    kept = keyed.join(dropped, "_key", "left_anti")
    repeated = stored(groups.groupBy("_key").count().where("count > 1").select("_key"), "repeated-rows")
    if not repeated.isEmpty():
        single = kept.join(repeated, "_key", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, "_key", "left_anti").unionByName(single)
    return kept.select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    found = find_personal_data(docs)
    text = F.when(F.size("spans") > 0, masked("text", "spans")).otherwise(F.col("text"))
    clean = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(docs).where("taken > 0")
    return mixed.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")).select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document, by the model in TOKENIZER_DIR."""
    model = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    return docs.select("doc_id", "source", encode("text", model).alias("tokens"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("personal data", without_personal_data),
    ("mixing", mixed_sources),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a tables folder after all stages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
