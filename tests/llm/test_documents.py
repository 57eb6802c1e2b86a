"""Operators on documents against plain Python, over small tables built here."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stageflow.llm.jaccard import jaccard_groups, largest_small_set, repeated, shingle_order
from stageflow.llm.language import fit_languages, held_out, identify_languages
from stageflow.llm.mixing import mix_sources, source_targets
from stageflow.llm.personal_data import KINDS, _apart, find_personal_data, known_formats, masked, trusted_values
from stageflow.llm.pieces import MARK, Pieces, decode, document_pieces, encode

SCHEMA = "doc_id long, text string, lang string, source string, size int"
MODEL = Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


def table(spark, texts, *, source="a", lang="en"):
    """Documents with ids from 0; `size` is an extra column with a clashing name."""
    return spark.createDataFrame([(i, t, lang, source, -1) for i, t in enumerate(texts)], SCHEMA)


def expected_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_near_copies_match_all_pairs(spark):
    # Made-up texts: originals of all lengths, and copies with some words changed.
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one", "É b", "é b", "a b c d e", "A B C D E", "a b c d e f"]
    shared = " ".join(pick.choices(words, k=60))
    for length in (6, 9, 12, 13, 14, 15, 16, 18, 25, 60, 200):
        for _ in range(3):
            original = pick.choices(words, k=length)
            texts.append(" ".join(original))
            for changes in (0, 1, 1, 2, 3):
                copy = list(original)
                for _ in range(changes):
                    copy[pick.choice([0, -1, pick.randrange(length)])] = "new"
                texts.append(" ".join(copy))
    texts += [f"{shared} {' '.join(pick.choices(words, k=40))}" for _ in range(12)] + ["word " * 5000]
    found = jaccard_groups(table(spark, texts))
    assert sorted(map(tuple, found.collect())) == expected_groups(texts)


def test_small_sets_end_where_subsets_cost_more():
    assert largest_small_set(80) == 9


def test_near_copies_of_repeated_rows_and_no_rows(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f"])
    assert sorted(map(tuple, jaccard_groups(docs.union(docs)).collect())) == [(0, 2, 0), (0, 2, 0), (1, 2, 0), (1, 2, 0)]
    assert jaccard_groups(docs.limit(0)).count() == 0


def test_repeated_values_are_counted_in_little_memory():
    random_values = np.random.default_rng(1)
    sets = [np.unique(random_values.integers(0, 400_000, 1_000).astype(np.uint64)) for _ in range(500)]
    values, count = np.unique(np.concatenate(sets), return_counts=True)
    size = sum(x.nbytes for x in sets)
    tracemalloc.start()
    found = repeated(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[0].tolist() == values[count > 1].tolist() and found[1].tolist() == count[count > 1].tolist()
    assert peak < 2.5 * size
    assert [x.tolist() for x in repeated([values[:1]])] == [[], []]


def test_shingle_order_takes_little_memory_on_the_driver(spark):
    counts = spark.range(-50_000, 50_000).select(F.col("id").alias("value"), (F.abs("id") % 7 + 2).alias("count"))
    tracemalloc.start()
    values, count = shingle_order(counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (values[1:] > values[:-1]).sum() == 99_999 and values[0] == values[1] == 0
    assert sorted(zip(values.view(np.int64).tolist(), count.tolist(), strict=True)) == sorted([(0, 0), *((i, abs(i) % 7 + 2) for i in range(-50_000, 50_000))])
    assert peak < 100 * len(values)
    assert [x.tolist() for x in shingle_order(counts.limit(0))] == [[0], [0]]


def test_languages_of_held_out_documents(spark):
    # Made-up words with each language's usual endings.
    ends = {"en": ["ing", "tion", "the"], "de": ["ung", "keit", "sch"], "fr": ["eau", "oux", "que"], "es": ["ción", "ado", "ñez"]}
    pick, rows = random.Random(1), []
    for i in range(400):
        lang = list(ends)[i % 4]
        rows.append((i, " ".join(pick.choice("bdfgk") + pick.choice(ends[lang]) for _ in range(30)), lang, "a", 0))
    odd = [(1000, None, "en", "a", 0), (1001, "12 ?!", "en", "a", 0), (1002, "", None, "a", 0), (1003, rows[0][1] * 400, None, None, 0)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    found = identify_languages(docs.withColumn("score", F.lit("clash")), fit_languages(docs)).withColumn("held", held_out("doc_id")).collect()
    got = {r["doc_id"]: r for r in found}
    assert all(got[i]["lang_pred"] == lang for i, _, lang, _, _ in rows if got[i]["held"])
    assert [got[i]["lang_pred"] for i in range(1000, 1004)] == ["und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in found)
    empty = docs.limit(0)
    assert {r["lang_pred"] for r in identify_languages(docs, fit_languages(empty)).collect()} == {"und"}


def test_targets_are_filled_up_to_their_caps(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0), ("d", 90)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes, weights=(5, 2, 1), share=1.5, most_copies=2).collect()}
    # 450 words: a is full at 20, d at 180; b and c share 250 at 2 to 1.
    assert found == pytest.approx({"a": 20, "b": 250 * 2 / 3, "c": 250 / 3, "d": 180, None: 0})


def test_mix_meets_targets_and_repeats(spark):
    pick = random.Random(5)
    rows = [(i, "w " * pick.randrange(0, 60), "en", pick.choice(["a", "b", "c", None]), -1) for i in range(600)] + [(999, None, None, None, -1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).collect()
    assert sorted(found) == sorted(mix_sources(docs.repartition(7)).collect())
    for source in ("a", "b", "c", None):
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) and r["size"] == (r["text"] or "").count("w") for r in own) if source else True
    assert mix_sources(docs.limit(0)).count() == 0


# Made-up personal data.
TEXTS = {
    "mail é.x a.b+c@d-e.co.uk_x@y.z or a@b": ["email:9:24", "email:24:30"],
    "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.255": ["ip:0:7", "ip:8:15", "ip:26:37"],
    "pay 4111 1111-1111 1111, not 4111 1111 1111 1112": ["card:4:23"],
    "😀 +1 (640) 555-0953 or +12": ["phone:2:19"],
    "": [],
    "x" * 50_000 + "@": [],
    "a." * 20_000 + "b@c" + ".d" * 20_000: ["email:0:80003"],
}


def test_known_formats_and_masks(spark):
    docs = table(spark, [*TEXTS, None])
    found = find_personal_data(docs).withColumn("masked", masked("text", "spans")).orderBy("doc_id").collect()
    listed = [[f"{KINDS[x['kind']]}:{x['start']}:{x['end']}" for x in r["known"]] for r in found]
    assert listed == [*TEXTS.values(), []]
    assert found[0]["masked"] == "mail é.x <EMAIL><EMAIL> or a@b"
    assert found[3]["masked"] == "😀 <PHONE> or +12" and found[-1]["masked"] is None
    assert find_personal_data(docs.limit(0)).count() == 0


def test_wordings_reveal_unknown_identifiers(spark):
    # Made-up numbers: the last one lacks the plus sign that the format asks for.
    texts = [f"please call me +1 640 555 09{i}" for i in range(10, 30)] + ["please call me 640-555-0953 now", "version 640-555-0953x"]
    found = find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [(KINDS[x["kind"]], x["start"], x["end"]) for x in found[20]["spans"]] == [("phone", 15, 27)]
    assert found[21]["spans"] == [] and found[0]["spans"] == found[0]["known"]
    assert trusted_values(spark.createDataFrame([], "wording string, value string, kind int")).count() == 0


def test_wordings_reveal_numbers_in_several_groups(spark):
    # Made-up numbers, written in groups.
    forms = ["(640) 555-0953", "640 555 0953", "640.555.0953", "(640)555-0953"]
    texts = [f"please call me +1 640 555 09{i}" for i in range(10, 50)] + [f"please call me {x}, or write" for x in forms]
    found = find_personal_data(table(spark, [*texts, "rooms 12 and 640 555 0954"])).orderBy("doc_id").withColumn("masked", masked("text", "spans")).collect()
    assert [r["masked"] for r in found[40:]] == ["please call me <PHONE>, or write"] * 4 + ["rooms 12 and 640 555 0954"]


def test_pieces_equal_the_reference_encoder(spark):
    import sentencepiece

    pick = random.Random(2)
    texts = ["", " ", "  a  b ", "a" * 4000, "漢字 é\x00x", "😀 text 😀😀", "the cat\n\n\tthe"]
    texts += ["".join(pick.choices("abcdeth .,-()\n'01éT", k=pick.randint(1, 60))) for _ in range(2000)]
    docs = table(spark, [*texts, None])
    found = docs.select("doc_id", encode("text", MODEL).alias("tokens")).withColumn("text", decode("tokens", MODEL)).orderBy("doc_id").collect()
    assert [r["tokens"] for r in found[:-1]] == sentencepiece.SentencePieceProcessor(model_file=str(MODEL)).encode(texts)
    assert [r["text"] for r in found] == [*texts, None]


def test_workers_forget_words_when_their_task_ends(spark):
    spark.range(200).repartition(4).select(encode(F.concat(F.lit("word"), "id"), MODEL).alias("tokens")).write.format("noop").mode("overwrite").save()

    def remembered(batches):
        from stageflow.llm.pieces import _loaded

        for batch in batches:
            yield pa.record_batch([pa.array([sum(len(x.words) + len(x.pairs) for x in _loaded.values())] * len(batch))], names=["n"])

    assert spark.range(0, 16, numPartitions=16).mapInArrow(remembered, "n long").where("n > 0").count() == 0


def test_unigram_pieces_equal_the_reference_encoder():
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.remove_extra_whitespaces = False
    # A made-up vocabulary.
    scores = {MARK: -3, "a": -4, "b": -4.1, "ab": -5, "ba": -5.2, f"{MARK}a": -4.5, "aba": -7.3, "bb": -9}
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((p, s, 1) for p, s in scores.items())]:
        model.pieces.add(piece=piece, score=score, type=kind)
    data = model.SerializeToString()
    texts = ["abab bba", "a", "xxab x", "b" * 9, "aabbaba abba"]
    assert Pieces(data).encode(texts).to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=data).encode(texts)


def test_document_pieces_encode_each_text_once(spark, workdir):
    texts = ["two  words", None, "", "▁mark", "日本 ½\x00"]
    table(spark, texts).write.parquet(f"{workdir}/documents.parquet")
    found = document_pieces(spark, workdir)
    expected = {i: (None if t is None else len(Pieces(MODEL.read_bytes()).encode([t])[0]), None if t is None else True) for i, t in enumerate(texts)}
    assert {r["doc_id"]: (r["n_tokens"], r["restored"]) for r in found.collect()} == expected
    assert found._jdf.queryExecution().executedPlan().toString().count("checked(") == 1
    table(spark, []).write.parquet(f"{workdir}/none/documents.parquet")
    assert document_pieces(spark, f"{workdir}/none").count() == 0


def test_number_signs_are_no_letters(spark):
    docs = table(spark, ["½ ² ①", "½ and words", "12 34"] + ["some plain english words here"] * 5)
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert (found[0], found[1], found[2]) == ("und", "en", "und")


def test_long_lists_of_values_match_plain_python(spark):
    # A made-up log whose addresses and numbers fill several blocks of the running sums.
    text = "é " + " ".join(f"row {i} 10.0.{i % 300}.7 x{i}@example.com ref {i}" for i in range(700))
    docs = table(spark, [text]).select("text", known_formats("text").alias("known"))
    row = docs.select("known", masked("text", "known").alias("clean")).first()
    places = [(KINDS.index(k), m.start(), m.end()) for k, p in (("email", r"x\d+@example\.com"), ("ip", r"10\.0\.\d+\.7")) for m in re.finditer(p, text)
              if k == "email" or int(m.group().split(".")[2]) < 256]
    assert [(x["kind"], x["start"], x["end"]) for x in row["known"]] == places
    expected = text
    for kind, start, end in sorted(places, key=lambda x: -x[1]):
        expected = f"{expected[:start]}<{KINDS[kind].upper()}>{expected[end:]}"
    assert row["clean"] == expected


def test_spans_apart_from_others_match_all_pairs(spark):
    pick, rows = random.Random(4), []
    for _ in range(60):
        cuts = [sorted(pick.sample(range(120), 2 * pick.randrange(0, 12))) for _ in range(2)]
        rows.append(tuple(list(zip(x[::2], x[1::2], strict=True)) for x in cuts))
        # Those taken may overlap and come in any order.
        rows[-1][1].extend((x, x + pick.randrange(1, 9)) for x in pick.choices(range(120), k=pick.randrange(3)))
    spans = "array<struct<start: int, end: int>>"
    found = spark.createDataFrame(rows, f"a {spans}, b {spans}").select("a", "b", _apart(F.col("a"), F.col("b")).alias("free")).collect()
    assert all(r["free"] == [x for x in r["a"] if not any(x["start"] < y["end"] and y["start"] < x["end"] for y in r["b"])] for r in found)


def test_longer_documents_are_taken_more_often(spark):
    # Half the documents are nine times as long; with these weights source b takes about 40 % of its words.
    rows = [(i, "w " * (90 if i % 2 else 10), "en", "ab"[i % 4 > 1], 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)

    def rates(lengths: float) -> list[float]:
        found = mix_sources(docs, weights=(4, 1), share=1.0, lengths=lengths).where("source = 'b'")
        return [r["rate"] for r in found.groupBy("size").agg(F.avg("copies").alias("rate")).orderBy("size").collect()]

    # The target is 0.4 of all words of b: 10 x + 90 * 3 x = 0.4 * 100.
    assert rates(0.5) == pytest.approx([1 / 7, 3 / 7], abs=0.04)
    assert rates(0.0) == pytest.approx([0.4, 0.4], abs=0.04)
