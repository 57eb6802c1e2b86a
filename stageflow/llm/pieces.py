"""SentencePiece encoding and decoding, with work shared between words.

No piece spans a word boundary, so a text is the sum of its marked words (a
word with the blanks before it, each written as U+2581). A task takes the
distinct marked words of its texts, sorts them, and walks the trie they form
depth first: a forward pass over the characters keeps, for every position, the
best way to reach it, and a word starts where it leaves its predecessor.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
#: Distinct words whose pieces a task remembers between batches.
REMEMBERED_WORDS = 250_000
#: Texts that a task takes from a batch at once.
TAKEN_AT_ONCE = 1_000
#: Characters encoded at a time.
ENCODED_TOGETHER = 1_000_000
UNIGRAM, BPE = 1, 2
BYTE = 6


class Pieces:
    """The pieces of a model file and the encoding of single words.

    Unigram models take the pieces with the largest sum of scores. BPE models
    merge the pair with the best score until none is left; the result's last
    piece up to any position is the only one whose pair with the piece before
    it survives merging on its own, which the same forward pass finds.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        parsed = proto.ModelProto.FromString(model)
        self.kind = parsed.trainer_spec.model_type
        rules = parsed.normalizer_spec
        if self.kind not in (UNIGRAM, BPE) or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only unigram and BPE models that leave texts as they are can be used")
        self.texts = [x.piece for x in parsed.pieces]
        self.scores = [x.score for x in parsed.pieces]
        self.ids = {x.piece: i for i, x in enumerate(parsed.pieces) if x.type in (1, 4, 5)}
        self.bytes = {int(x.piece[3:5], 16): i for i, x in enumerate(parsed.pieces) if x.type == BYTE}
        self.unknown = parsed.trainer_spec.unk_id
        #: Everything a piece can end in, with the piece's id where it is one.
        self.endings = {x[i:]: -1 for x in self.ids for i in range(len(x))} | self.ids
        self.unknown_score = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.spelled = [
            bytes([int(x.piece[3:5], 16)]) if x.type == BYTE else b"" if x.type == 3 else x.piece.replace(MARK, " ").encode()
            for x in parsed.pieces
        ]
        self.spelled[self.unknown] = " ⁇ ".encode()
        self.stored = [i.to_bytes(4, "little") for i in range(len(self.texts))]
        self.word = self._word_pattern()
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}

    def _word_pattern(self) -> re.Pattern:
        """Marked words, cut before punctuation that no piece joins to a letter,
        so that a word is the same whatever follows it."""
        apart = {chr(x) for x in range(128) if not chr(x).isalnum()}
        joined = {(x[i], x[i + 1]) for x in self.ids for i in range(len(x) - 1)}
        while bound := {b for a, b in joined if b in apart and a not in apart and a != MARK}:
            apart -= bound
        letters = f"[^{MARK}{re.escape(''.join(sorted(apart)))}]+"
        return re.compile(f"{MARK}*{letters}|{MARK}*[^{MARK}]+|{MARK}+")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best pair, leftmost first."""
        parts = list(text)
        while True:
            found = [(-self.scores[i], at) for at in range(len(parts) - 1) if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not found:
                return parts
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves this pair of pieces as it is; left is -1 at a
        word's start and after a character that is no piece."""
        pieces = [self.texts[x] for x in (left, right) if x >= 0]
        text = "".join(pieces)
        return (len(pieces) == 1 or text not in self.ids) and self.merged(text) == pieces

    def _merge(self, word: str, reached: list) -> None:
        """Extend `reached` to the word's end by the last piece of each merged word[:end]."""
        endings, pairs = self.endings, self.pairs
        for end in range(len(reached), len(word) + 1):
            start = end - 1
            while start >= 0 and (piece := endings.get(word[start:end])) is not None:
                if piece >= 0:
                    before = reached[start][0]
                    pair = (before << 32) + piece
                    apart = pairs.get(pair)
                    if apart is None:
                        apart = pairs[pair] = self._stays_apart(before, piece)
                    if apart:
                        reached.append((piece, start, 0.0))
                        break
                start -= 1
            else:
                reached.append((-1, end - 1, 0.0))

    def _score(self, word: str, reached: list) -> None:
        """Extend `reached` to the word's end by the last piece on the best way to each position."""
        for end in range(len(reached), len(word) + 1):
            best = (-1, end - 1, reached[end - 1][2] + self.unknown_score)
            for start in range(end - 1, -1, -1):
                piece = self.endings.get(word[start:end])
                if piece is None:
                    break
                if piece >= 0 and (score := reached[start][2] + self.scores[piece]) > best[2]:
                    best = (piece, start, score)
            reached.append(best)

    def _way(self, word: str, reached: list[tuple[int, int, float]]) -> bytes:
        """The ids on the way to the word's end. A character that is no piece
        gives its bytes, or one unknown id for neighbouring ones."""
        found, end, after = [], len(word), 0
        while end:
            piece, start, _ = reached[end]
            if piece >= 0:
                found.append(self.stored[piece])
            elif self.bytes:
                found += [self.stored[self.bytes[x]] for x in reversed(word[start].encode("utf-8", "replace"))]
            elif self.kind == BPE or after >= 0:
                found.append(self.stored[self.unknown])
            end, after = start, piece
        return b"".join(reversed(found))

    def encode_words(self, words: list[str]) -> None:
        """Remember the pieces of these words as little-endian 32-bit ids."""
        extend = self._merge if self.kind == BPE else self._score
        #: For every position of the current word: last piece, its start, score.
        reached: list[tuple[int, int, float]] = [(-1, 0, 0.0)]
        before = ""
        for word in sorted(words):
            shared = 0
            for x, y in zip(before, word, strict=False):
                if x != y:
                    break
                shared += 1
            del reached[shared + 1 :]
            extend(word, reached)
            self.words[word] = self._way(word, reached)
            before = word

    def encode(self, texts: list[str | None]) -> pa.Array:
        parts: list[bytes] = []
        while len(parts) < len(texts):
            size, end = 0, len(parts)
            while end < len(texts) and size < ENCODED_TOGETHER:
                size, end = size + len(texts[end] or ""), end + 1
            parts += self._encode(texts[len(parts) : end])
        return _lists([len(x) // 4 for x in parts], np.frombuffer(b"".join(parts), dtype="<i4"), [x is None for x in texts])

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        split = [self.word.findall((MARK + x).replace(" ", MARK)) if x else [] for x in texts]
        distinct = set().union(*split)
        new = distinct.difference(self.words)
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            new = distinct
        self.encode_words(list(new))
        known = self.words.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        spelled = self.spelled.__getitem__
        texts = []
        for ids in tokens:
            text = b"".join(map(spelled, ids.values.to_numpy().tolist())).decode("utf-8", "replace") if ids.is_valid else None
            texts.append(text[1:] if text and text[0] == " " else text)
        return pa.array(texts, pa.string())


def _lists(lengths: list[int], values: np.ndarray, missing: list[bool]) -> pa.Array:
    ends = np.r_[0, np.cumsum(lengths, dtype=np.int64)].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()), mask=pa.array(missing, pa.bool_()))


_loaded: dict[bytes, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """The worker's copy: it keeps its words until its task ends."""
    if model not in _loaded:
        _loaded[model] = Pieces(model)
    return _loaded[model]


def _by_task(model: bytes, made: Callable[[Pieces, pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """What `made` gives for a task's values, a few at a time. The process waits for
    other tasks afterwards, so it gives back the memory that the words took."""

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(model)
        try:
            for batch in batches:
                for start in range(0, len(batch), TAKEN_AT_ONCE):
                    yield made(pieces, batch.slice(start, TAKEN_AT_ONCE))
        finally:
            batch = None
            pieces.words.clear()
            pieces.pairs.clear()
            pa.default_memory_pool().release_unused()

    each.__name__ = made.__name__
    return each


def encode(text: Column | str, model_file: str | Path) -> Column:
    """The piece ids of a text column, as the model file's own library encodes
    it without control pieces. Null gives null, an empty text no ids."""
    model = Path(model_file).read_bytes()

    def encoded(pieces: Pieces, texts: pa.Array) -> pa.Array:
        return pieces.encode(texts.to_pylist())

    return F.arrow_udf(_by_task(model, encoded), "array<int>")(text)


def decode(tokens: Column | str, model_file: str | Path) -> Column:
    """The text of a column of piece ids. Null gives null. Bytes that aren't
    UTF-8 become U+FFFD. Encoding and decoding returns every text unchanged,
    but for U+2581, which becomes a blank."""
    model = Path(model_file).read_bytes()
    return F.arrow_udf(_by_task(model, Pieces.decode), "string")(tokens)


def encode_checked(text: Column | str, model_file: str | Path) -> Column:
    """The struct (tokens, restored) of a text column: its piece ids, and whether
    decoding them gives the text back, U+2581 taken as a blank. Null gives nulls."""
    model = Path(model_file).read_bytes()

    def checked(pieces: Pieces, texts: pa.Array) -> pa.Array:
        tokens = pieces.encode(texts.to_pylist())
        restored = pc.equal(pieces.decode(tokens), pc.replace_substring(texts, MARK, " "))
        return pa.StructArray.from_arrays([tokens, restored], ["tokens", "restored"])

    return F.arrow_udf(_by_task(model, checked), "struct<tokens: array<int>, restored: boolean>")(text)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding them
    gives the text back. The 32,000-piece model lies in TOKENIZER_DIR."""
    model = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", encode_checked("text", model).alias("_checked"))
    tokens = F.col("_checked.tokens")
    return docs.select("doc_id", F.when(tokens.isNotNull(), F.size(tokens)).alias("n_tokens"), "_checked.restored", "_checked.tokens")
