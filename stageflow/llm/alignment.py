"""Which tokens of two tokenizers cover the same text.

Both split the same bytes, so each stretch between two neighbouring token ends,
of either tokenizer, lies in exactly one token of each: the two are linked. Where
both end a token, a group ends that one can translate as a whole. Tasks work on
Arrow tables of a few megabytes of text: a join on (document, end) lines up the
token ends, and partial counts of linked ids go to Spark, which adds them up and
returns to each table the counts of the ids it holds.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stageflow.llm.storage import stored

#: Characters of text in one table, but for a longer single document.
ALIGNED_TOGETHER = 1_000_000
#: How byte-level vocabularies cut a text before they merge bytes.
CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of blanks too long for the faster of two byte-level encoders.
LONG_BLANKS = re.compile(r"\s{20000}")

#: Documents aligned together. `links` are positions in the lists a and b of
#: linked ids, for one document after the other, as compressed 32-bit numbers.
TABLE = pa.schema(
    [("table", pa.string()), ("doc_id", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string())), ("links", pa.binary())]
    + [(x, pa.list_(pa.int32())) for x in ("n_a", "n_b", "n_groups", "n_links", "a", "b")]
    + [("counts", pa.list_(pa.int64()))]
)


@dataclass(frozen=True)
class Tokens:
    """An encoder of text lists, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    spelled: pa.Array


@functools.cache
def byte_level(vocabulary: bytes) -> Tokens:
    """A byte-level BPE tokenizer file (JSON), applied to a blank and the text."""
    import tiktoken
    from tokenizers import Tokenizer

    model = json.loads(vocabulary)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(sorted({*range(256)} - {*shown}))}
    special = {x["content"] for x in model["added_tokens"]}
    ranks = {bytes(letters[c] for c in x): i for x, i in model["model"]["vocab"].items() if x not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=CUT, mergeable_ranks=ranks, special_tokens={})
    sure = Tokenizer.from_str(vocabulary.decode())
    sure.encode_special_tokens = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            sure.encode(" " + x, add_special_tokens=False).ids if LONG_BLANKS.search(x) else fast.encode_ordinary(" " + x) for x in texts
        ]

    spelled = [b""] * (max(ranks.values()) + 1)
    for x, i in ranks.items():
        spelled[i] = x
    return Tokens(encode, pa.array(spelled, pa.binary()))


@functools.cache
def pieces(model: bytes) -> Tokens:
    """A SentencePiece model file, which puts a blank before the text itself."""
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_proto=model)
    texts = [loaded.id_to_piece(i) for i in range(loaded.get_piece_size())]
    spelled = [bytes([int(x[3:5], 16)]) if loaded.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(texts)]
    return Tokens(lambda texts: loaded.encode(texts, num_threads=1), pa.array(spelled, pa.binary()))


def _spelled(ids: pa.ListArray, tokens: Tokens) -> pa.ListArray:
    return pa.ListArray.from_arrays(ids.offsets, tokens.spelled.take(ids.values))


def _ends(ids: pa.ListArray, tokens: Tokens, name: str) -> pa.Table:
    """One row per token: its document, where it ends there in bytes, and its id."""
    document = pc.list_parent_indices(ids)
    total = np.r_[0, np.cumsum(pc.binary_length(tokens.spelled).take(ids.values).to_numpy(), dtype=np.int64)]
    before = total[ids.offsets.to_numpy()[:-1]]
    return pa.table({"document": document, "end": total[1:] - before[document.to_numpy()], name: pc.list_flatten(ids)})


def _joined(values: pa.Array, last: np.ndarray, separator: str) -> pa.Array:
    """Strings joined up to and including each one marked as the last of its run."""
    offsets = np.r_[0, np.flatnonzero(last) + 1].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), values), separator)


def _aligned(doc_ids: list, texts: list[str | None], left: Tokens, right: Tokens) -> dict[str, list]:
    """The row of TABLE for some documents."""
    wanted = [b" " + x.encode("utf-8", "replace") if x else None for x in texts]
    ids = [pa.array(x.encode([t or "" for t in texts]), pa.list_(pa.int32())) for x in (left, right)]
    same = [pc.fill_null(pc.equal(pc.binary_join(_spelled(x, t), b""), pa.array(wanted, pa.binary())), False) for x, t in zip(ids, (left, right), strict=True)]
    kept = pc.and_(*same)
    ids = [x.filter(kept) for x in ids]
    at = np.flatnonzero(kept.to_numpy(zero_copy_only=False))

    a, b = _ends(ids[0], left, "a"), _ends(ids[1], right, "b")
    linked = a.join(b, ["document", "end"], join_type="full outer", use_threads=False).sort_by([("document", "ascending"), ("end", "ascending")]).combine_chunks()
    is_a, is_b = (linked[x].is_valid().to_numpy() for x in ("a", "b"))
    both = is_a & is_b
    document = linked["document"].to_numpy()
    pair = (pc.fill_null_backward(linked["a"]).to_numpy().astype(np.int64) << 32) + pc.fill_null_backward(linked["b"]).to_numpy()
    encoded = pa.array(pair).dictionary_encode()
    counts = pa.table({"pair": encoded.indices}).group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
    pairs = encoded.dictionary.to_numpy()

    groups = pc.binary_join_element_wise(
        _joined(pc.list_flatten(ids[0]).cast(pa.string()), both[is_a], ","),
        _joined(pc.list_flatten(ids[1]).cast(pa.string()), both[is_b], ","),
        "|",
    )
    of_group = document[both]
    spelled = _joined(groups, np.diff(of_group, append=-1) != 0, ";")

    def per_document(values: np.ndarray) -> list[int]:
        return np.bincount(at[values], minlength=len(texts)).tolist()

    digests = [""] * len(texts)
    for i, x in zip(at, spelled, strict=True):
        digests[i] = hashlib.sha256(x.as_buffer()).hexdigest()
    return {
        "table": [uuid.uuid4().hex],
        "doc_id": [doc_ids],
        "n_a": [per_document(document[is_a])],
        "n_b": [per_document(document[is_b])],
        "n_groups": [per_document(of_group)],
        "groups_sha256": [digests],
        "n_links": [per_document(document)],
        "links": [pa.compress(encoded.indices.to_numpy().tobytes(), "zstd", asbytes=True)],
        "a": [pairs >> 32],
        "b": [pairs & 0xFFFFFFFF],
        "counts": [counts["count_all"].to_numpy()],
    }


def aligned_tables(docs: DataFrame, byte_level_file: str | Path, piece_file: str | Path) -> DataFrame:
    """Documents (doc_id, text) in tables of some megabytes, one row each, with
    the links between their tokens as positions in a list of linked ids."""
    files = Path(byte_level_file).read_bytes(), Path(piece_file).read_bytes()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = byte_level(files[0]), pieces(files[1])
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // ALIGNED_TOGETHER, prepend=-1))
            for start, end in zip(cuts, [*cuts[1:], len(sizes)], strict=True):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_pydict(_aligned(part["doc_id"].to_pylist(), part["text"].to_pylist(), left, right), schema=TABLE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, from_arrow_schema(TABLE))


def linked_ids(tables: DataFrame) -> DataFrame:
    """(a, b, links, best): how often two ids are linked in all documents, and
    whether no other id is linked with this b more often."""
    counts = tables.select(F.inline(F.arrays_zip("a", "b", "counts"))).groupBy("a", "b").agg(F.sum("counts").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _document_rows(table: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of one table, their links valued by what was `found` for its ids."""
    row = {name: table[name].combine_chunks()[0].values for name in table.column_names if name not in ("table", "links")}
    found = found.sort_by("position")
    ends = np.r_[0, np.cumsum(row["n_links"].to_numpy(), dtype=np.int64)]
    links = np.frombuffer(pa.decompress(table["links"][0].as_buffer(), int(ends[-1]) * 4, "zstd"), dtype="<i4")

    def added(values: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(values[links], dtype=np.int64)]
        return np.diff(sums[ends])

    none = np.zeros(len(row["doc_id"]), dtype=np.int64)
    row["n_best"] = added(found["best"].to_numpy().astype(np.int64)) if len(links) else none
    row["count_sum"] = added(found["links"].to_numpy()) if len(links) else none
    names = [x.split()[0] for x in DOCUMENT.split(", ")]
    return pa.table({x: pa.array(row[x]).cast(pa.string() if x == "groups_sha256" else pa.int64()) for x in names})


def align_documents(docs: DataFrame, byte_level_file: str | Path, piece_file: str | Path) -> DataFrame:
    """Per document of `docs` (doc_id, text): its tokens in both tokenizers,
    groups, links, links to the id most often linked (`n_best`, ties included),
    the sum of its links' counts over all documents, and a digest of its groups.

    A text that a tokenizer doesn't give back byte by byte has no tokens, like a
    null or empty one: zeros and an empty digest. Repeated rows each count and
    give a row; an empty table gives none.
    """
    tables = stored(aligned_tables(docs, byte_level_file, piece_file), "aligned")
    ids = tables.select("table", F.posexplode(F.arrays_zip("a", "b")).alias("position", "ids")).select("table", "position", "ids.*")
    found = ids.join(linked_ids(tables), ["a", "b"]).select(F.col("table").alias("of_table"), "position", "links", "best")
    documents = tables.drop("a", "b", "counts")
    return documents.groupBy("table").cogroup(found.groupBy("of_table")).applyInArrow(_document_rows, DOCUMENT)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents aligned between the two large vocabularies in TOKENIZER_DIR."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return align_documents(docs, folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model")
