"""Language identification in two steps: first the language family, then the
language within it.

Both steps are one-versus-one linear support vector machines over hashed byte
trigrams. Separating families first leaves each of the finer machines only the
languages that are hard to tell apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Families by ISO 639-1 code. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nn no nb sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt ug uz",
    "indo-aryan": "bn gu hi mr ne pa si sd ur",
    "iranian": "fa ku ps tg",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNDETERMINED = "und"
CELLS = 1 << 14
#: Bytes that aren't part of a letter count as blanks.
AS_BLANK = np.array([x if x > 127 or chr(x).isalpha() else 32 for x in range(256)], dtype=np.uint32)


def trigrams(text: str) -> np.ndarray:
    """Hashed counts of byte trigrams, damped and scaled to length one."""
    b = AS_BLANK[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    cells = ((b[:-2] * 0x10001 + b[1:-1] * 0x101 + b[2:]) * np.uint32(2654435761)) >> np.uint32(18)
    counts = np.sqrt(np.bincount(cells, minlength=CELLS).astype(np.float32))
    return counts / max(np.linalg.norm(counts), 1e-9)


def separate(x: np.ndarray, y: np.ndarray, *, cost: float = 10.0, rounds: int = 20) -> np.ndarray:
    """Weights of the linear support vector machine for labels y of 1 and -1,
    by coordinate descent on its dual. Rows of x have length one."""
    alpha, w = np.zeros(len(y)), np.zeros(x.shape[1], dtype=np.float32)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            step = min(max(alpha[i] + 1 - y[i] * float(x[i] @ w), 0.0), cost) - alpha[i]
            if step:
                alpha[i] += step
                w += np.float32(step * y[i]) * x[i]
    return w


class Machines:
    """One-versus-one machines over a set of labels."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.labels = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.labels)), 2))
        columns = []
        for a, b in self.pairs:
            rows = np.isin(labels, [self.labels[a], self.labels[b]])
            columns.append(separate(x[rows], np.where(labels[rows] == self.labels[a], 1, -1)))
        self.weights = np.stack(columns, axis=1) if columns else np.zeros((x.shape[1], 0), dtype=np.float32)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the label with most wins, ties by the sum of margins, and how
        sure its closest win is, from 0 to 1."""
        margins = x @ self.weights
        wins, total = np.zeros((len(x), len(self.labels))), np.zeros((len(x), len(self.labels)))
        closest = np.full((len(x), len(self.labels)), np.inf)
        for column, (a, b) in enumerate(self.pairs):
            for label, margin in ((a, margins[:, column]), (b, -margins[:, column])):
                wins[:, label] += margin > 0
                total[:, label] += margin
                closest[:, label] = np.minimum(closest[:, label], margin)
        best = np.lexsort((total, wins), axis=1)[:, -1]
        sure = 1 / (1 + np.exp(-2 * np.clip(closest[np.arange(len(x)), best], -20, 20)))
        return np.array(self.labels, dtype=object)[best], sure


class LanguageModel:
    """Machines for the families and, within each, for its languages."""

    def __init__(self, texts: list[str], languages: list[str]):
        x = np.zeros((len(texts), CELLS), dtype=np.float32)
        for row, text in zip(x, texts, strict=True):
            row[:] = trigrams(text)
        languages = np.array(languages, dtype=object)
        families = np.array([FAMILY.get(re.split("[-_]", x.lower())[0], x) for x in languages], dtype=object)
        self.families = Machines(x, families)
        self.within = {f: Machines(x[families == f], languages[families == f]) for f in self.families.labels}

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        labels, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t and self.within and any(map(str.isalpha, t))]
        for part in (known[i : i + 256] for i in range(0, len(known), 256)):
            x, part = np.stack([trigrams(texts[i]) for i in part]), np.array(part)
            families, sure = self.families.predict(x)
            for family, machines in self.within.items():
                rows = families == family
                if rows.any():
                    labels[part[rows]], surer = machines.predict(x[rows])
                    scores[part[rows]] = np.minimum(sure[rows], surer)
        return labels.tolist(), scores.tolist()


def held_out(doc_id: Column | str) -> Column:
    """A fifth of all documents, by their id, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_languages(docs: DataFrame, *, per_language: int = 300) -> LanguageModel:
    """A model fitted on `docs` (doc_id, text, lang), held-out ones excepted.

    It learns from at most `per_language` documents of each language, chosen by
    a hash of their id, so the list of chosen ids is short. Rows without text, letters or language teach nothing.
    """
    usable = docs.where(~held_out("doc_id") & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang", F.row_number().over(by_hash).alias("n")).where(F.col("n") <= per_language)
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi").toPandas()
    rows = rows.sort_values(["lang", "doc_id", "text"])
    return LanguageModel(rows["text"].tolist(), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred and score (0 to 1) for every row, from the whole
    text alone. Null texts and texts without a letter are `und` with score 0, as
    is every text if the model saw no language. Columns of these names are
    replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            labels, scores = shared.value.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    found = predicted("text")
    rest = [F.col(x) for x in docs.columns if x not in ("lang_pred", "score")]
    return docs.select(*rest, found.alias("_found")).select(*rest, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
