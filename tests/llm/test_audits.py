"""Shards, source audit and token alignment against plain Python, over small
tables built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stageflow.llm.alignment import align_documents, document_alignment
from stageflow.llm.divergence import source_audit
from stageflow.llm.shards import document_shards, in_shards, numbered, shuffle_of, write_shards

FOLDER = Path(os.environ["TOKENIZER_DIR"])
# Extra columns with clashing names stand in every table.
SCHEMA = "doc_id long, text string, lang string, source string, shard int, row string, value int, table int"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, 7, "x", -1, 0) for i, text, lang, source in rows], SCHEMA)


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 10, 101, 1000])
def test_shuffle_is_a_permutation_and_turns_back(spark, rows):
    shuffle = shuffle_of(spark, rows, 3, seed=4)
    placed = spark.range(rows).withColumn("place", shuffle.place(F.col("id"))).select("id", "place.*")
    found = placed.withColumn("back", shuffle.number(F.col("shard"), F.col("slot"))).collect()
    assert all(r["back"] == r["id"] for r in found)
    assert sorted(r["slot"] * 3 + r["shard"] for r in found) == list(range(rows))
    if rows == 1000:
        moved = [abs(r["slot"] * 3 + r["shard"] - r["id"]) for r in found]
        assert 250 < sum(moved) / rows < 420


def test_shards_depend_on_values_only(spark):
    rows = [(i, None if i % 7 == 0 else f"text {i}", None, "a") for i in range(300)] + [(None, "", "en", None)] + [(5, "copy", None, None)] * 40
    docs = table(spark, rows)
    placed = in_shards(docs, 7)
    assert placed.columns == [c for c in docs.columns if c not in ("shard", "row")] + ["shard", "slot"]
    found = Counter(map(tuple, placed.collect()))
    assert found == Counter(map(tuple, in_shards(docs.repartition(11), 7).collect()))
    assert sum(found.values()) == len(found) == len(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r[-2]].append(r[-1])
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert in_shards(docs.limit(0), 7).count() == 0
    assert sorted(r["row"] for r in numbered(docs.select("doc_id"))[0].collect()) == list(range(len(rows)))


def test_written_shards_are_in_slot_order(spark, workdir):
    docs = table(spark, [(i, f"text {i}", "en", "a") for i in range(50)])
    write_shards(docs, f"{workdir}/shards", 4)
    for shard in range(4):
        slots = [r["slot"] for r in spark.read.parquet(f"{workdir}/shards/shard={shard}").select("slot").coalesce(1).collect()]
        assert sorted(slots) == list(range(len(slots))) and len(slots) in (12, 13)


def test_document_shards_columns(spark, workdir):
    table(spark, [(1, None, None, None), (2, "é", None, None), (3, "é", None, None)]).write.parquet(f"{workdir}/documents.parquet")
    found = {r["doc_id"]: r for r in document_shards(spark, workdir).collect()}
    copy = (3, zlib.crc32("é".encode()))
    assert {i: (r["size"], r["text_crc32"]) for i, r in found.items()} == {1: (1, 0), 2: copy, 3: copy}
    assert {r["law"] for r in found.values()} == {"rows"} and {r["grown_shard"] for r in found.values()} == {None}


def expected_audit(rows, least_docs, most_terms):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = ["".join(c.lower() if c.isascii() else c for c in x) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        others = sorted(s for x, s in groups if x == lang)

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        own = shares(uses[lang, source])
        pairs = []
        for other in others:
            if other != source:
                theirs = shares(uses[lang, other])
                pairs.append((-sum(gap(own[t], theirs[t]) for t in kept), other.encode(), other))
        whole = shares(sum((uses[lang, s] for s in others), Counter()))
        terms = [(-gap(own[t], whole[t]), t.encode(), t) for t in kept if uses[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
            result |= {(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)}
    return result


def test_source_audit_matches_word_by_word(spark, monkeypatch):
    # Made-up texts of words with very different frequencies.
    pick = random.Random(5)
    words = ["The", "the", "É", "é", "naïve", "x1y", "日本", "it's"] + [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(100)]
    rows = []
    for i in range(400):
        lang, source = pick.choice([("en", "a"), ("en", "b"), ("en", None), ("en", "é"), (None, "a"), ("de", "a"), ("fr", "a"), ("fr", "b")])
        text = " ".join(pick.choice(words[: pick.choice([8, 30, len(words)])]) for _ in range(pick.randrange(60)))
        rows.append((i, text if i % 9 else None, lang, source))
    rows += [(400, "12 !", "en", "empty"), (401, None, "xx", "a"), (402, "one", "xx", "b")]
    docs = table(spark, rows)
    found = [tuple(r) for r in source_audit(docs, least_docs=4, most_terms=3).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_audit(rows, 4, 3)
    assert source_audit(docs.limit(0)).count() == 0
    monkeypatch.setattr("stageflow.llm.divergence.COUNTED_TOGETHER", 20)
    assert {tuple(r) for r in source_audit(docs.coalesce(1), least_docs=4, most_terms=3).collect()} == set(found)


def expected_alignment(rows):
    byte_level = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}
    aligned, counts = [], Counter()
    for i, text in rows:
        a, b = ([], []) if not text else (byte_level.encode(" " + text, add_special_tokens=False).ids, model.encode(text))
        spelled = [[bytes(letters[c] for c in byte_level.id_to_token(x)) for x in a]]
        spelled.append([bytes([int(model.id_to_piece(x)[3:5], 16)]) if model.is_byte(x) else model.id_to_piece(x).replace("▁", " ").encode() for x in b])
        if not text or any(b"".join(x) != b" " + text.encode() for x in spelled):
            aligned.append((i, [], [], [], []))
            continue
        spans = []
        for parts in spelled:
            ends = [0]
            for x in parts:
                ends.append(ends[-1] + len(x))
            spans.append(list(zip(ends, ends[1:])))
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            sides = [",".join(str(x) for x, (s, e) in zip(ids, where) if start <= s and e <= end) for ids, where in zip((a, b), spans)]
            groups.append("|".join(sides))
            start = end
        counts.update(links)
        aligned.append((i, a, b, groups, links))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return Counter(
        (i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, a, b, groups, links in aligned
    )


def test_alignment_matches_all_token_pairs(spark, workdir, monkeypatch):
    # Made-up texts, with marks and names of special tokens as plain text.
    texts = ["Hello world, this is unbelievably good", "x", None, "", " ", "  two  blanks\n\n", "▁mark", "<|endoftext|> </s> <0x41>", "日本語のテキスト ½² 🙂\x00", "naïve café"]
    pick = random.Random(2)
    texts += [" ".join("".join(pick.choices("abcdeé", k=pick.randrange(1, 12))) for _ in range(pick.randrange(1, 60))) for _ in range(60)]
    rows = [(i, x) for i, x in enumerate(texts)] + [(3, "repeated row")] * 2 + [(99, " " * 25_000 + "after a long gap")]
    docs = table(spark, [(i, x, None, None) for i, x in rows])
    docs.write.parquet(f"{workdir}/documents.parquet")
    assert Counter(map(tuple, document_alignment(spark, workdir).collect())) == expected_alignment(rows)
    files = FOLDER / "byte_bpe_50k.json", FOLDER / "piece_bpe_32k.model"
    assert align_documents(docs.limit(0), *files).count() == 0
    assert {tuple(r)[1:] for r in align_documents(docs.where("text IS NULL OR text = ''"), *files).collect()} == {(0, 0, 0, 0, 0, 0, "")}
