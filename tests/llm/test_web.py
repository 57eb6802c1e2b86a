"""Web archives, URL verdicts and license scans."""

from __future__ import annotations

import hashlib
import io

import pytest

from stageflow.llm.license_names import GNU_HEADER, HEADERS, text_templates
from stageflow.llm.licenses import scan_licenses
from stageflow.llm.url_trust import judge_urls, spread
from stageflow.llm.warc import members, parse, read_archives, record, write_archives

PAGES = "page_id long, url string, html string, host string"


def test_archives_give_back_every_page(spark, workdir):
    same = "é" * 600
    pages = {1: None, 2: "", 3: "short", 4: "short", 5: same, 6: same, 7: same, 8: "\r\n\r\n" + "x" * 3_000_000}
    table = spark.createDataFrame([(i, f"http://a/{i} b\r\n", html, "x") for i, html in pages.items()], PAGES)
    archives = write_archives(table, f"{workdir}/warc")
    found = {r["page_id"]: r for r in read_archives(archives, f"{workdir}/warc").collect()}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        payload = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = i in (5, 6)
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
        assert found[i]["payload"] == (None if revisit else payload)
    assert read_archives(write_archives(table.limit(0), f"{workdir}/none"), f"{workdir}/none").count() == 0


def test_damaged_archives_are_refused():
    # A deliberately damaged archive.
    good = record(1, None, b"payload", None, "2025-01-01T00:00:00Z")
    assert parse(next(members(io.BytesIO(good))))["payload"] == b"payload"
    with pytest.raises(ValueError, match="ends within"):
        list(members(io.BytesIO(good + good[:-9])))
    inflated = next(members(io.BytesIO(good)))
    with pytest.raises(ValueError, match="digest"):
        parse(inflated.replace(b"\r\n\r\npayload", b"\r\n\r\nPayload"))
    with pytest.raises(ValueError, match="length"):
        parse(inflated + b"x")


def test_rules_and_links_decide(spark):
    link = '<a href="https://bad.net/es/x">'
    rows = [
        (1, "http://A.example.com/en/x?y", None, "z"),
        (2, "https://www.example.com/en/", "", "z"),
        (3, "http://b.com", "", "z"),
        (4, None, "", "z"),
        (5, "no scheme", "", "z"),
        (6, "http://bad.net/es/1", "", "z"),
        (7, "http://links.org/1", link, "z"),
        (8, "http://plain.org/#a://b/", '<a href="/x">', "z"),
    ]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("b.com", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("bad.net", "/es/1", "net/es/", "block"),
        7: ("links.org", "/1", None, "block"),
        8: ("plain.org", "/", None, "allow"),
    }


def test_trust_follows_links(spark):
    seeds = spark.createDataFrame([("a", 1)], "host string, weight long")
    links = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("b", "a", 1)], "source string, target string, links long")
    got = {r["host"]: r["score"] for r in spread(seeds, links, rounds=3).collect()}
    want = {"a": 1.0, "b": 0.0, "c": 0.0}
    for _ in range(3):
        want = {"a": 0.15 + 0.85 * want["b"], "b": 0.85 * 0.75 * want["a"], "c": 0.85 * 0.25 * want["a"]}
    assert {k: got.get(k, 0.0) for k in want} == pytest.approx(want)


def test_many_good_links_outweigh_a_bad_one(spark):
    # Made-up pages: 20 allowed hosts link to liked.org, nobody links to lone.org, and both link to one blocked host.
    bad = '<a href="https://bad.net/es/x">'
    rows = [(i, f"http://good{i}.example.com/", '<a href="http://liked.org/">', "z") for i in range(20)]
    rows += [(20, "http://liked.org/", bad, "z"), (21, "http://lone.org/", bad, "z"), (22, "http://bad.net/es/1", "", "z")]
    rules = (("allow", "com/"), ("block", "net/es/"))
    found = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert (found[20], found[21], found[22]) == ("allow", "block", "block")


def test_licenses_come_from_the_file_or_the_nearest_directory(spark):
    files = {
        "LICENSE": "Released under the MIT License.",
        "a/x.py": "code",
        "a/b/COPYING.txt": "This work is licensed under the GNU General Public License, version 3.",
        "a/b/c/y.py": None,
        "a/b/z.py": "first\nLicensed under the Apache License, Version 2.0.\nlast",
        "a/bc/w.py": "Licensed to nobody in particular but with care",
    }
    table = spark.createDataFrame([(p, t, 1) for p, t in files.items()] + [(None, "x", 1)], "path string, text string, score int")
    found = {r["path"]: (r["license"], r["found"]) for r in scan_licenses(table.union(table)).collect()}
    assert found == {
        "LICENSE": ("MIT", "own"),
        "a/x.py": ("MIT", "directory"),
        "a/b/COPYING.txt": ("GPL-3.0", "own"),
        "a/b/c/y.py": ("GPL-3.0", "directory"),
        "a/b/z.py": ("Apache-2.0", "own"),
        "a/bc/w.py": ("MIT", "directory"),
    }
    assert scan_licenses(table.limit(0)).count() == 0


def test_license_texts_headers_and_notices_are_told_from_their_relatives(spark):
    texts = {f"{i}-{license}/LICENSE": (license, f"Copyright (c) 2021 Some Holder\n\n{text}") for i, (license, text) in enumerate(text_templates())}
    mit = next(text for license, text in text_templates() if license == "MIT")
    texts["untitled/LICENSE"] = ("MIT", mit.removeprefix("MIT License"))
    wrapped = "\n".join(f" * {line}" for line in GNU_HEADER.format(name="GNU Lesser General Public License", version="2.1").splitlines())
    notices = {
        "between": ("MIT", "It reads tables of any size and shape. Released under the MIT License. More examples are in the other folder."),
        "lesser": ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
        "attribution": ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        "mozilla": ("MPL-2.0", "Licensed under the MPL, Version 2.0."),
        "later": ("GPL-2.0", "Distributed under the GPLv2 or later."),
        "wrapped.c": ("LGPL-2.1", f"/*\n{wrapped}\n */\nint main() {{}}"),
        "wrapped.py": ("Apache-2.0", "import os\n# Released under the\n# Apache License,\n# Version 2.0.\nos.getcwd()"),
        "header.rs": ("MPL-2.0", "\r\n".join(f"// {line}" for line in HEADERS["MPL-2.0"].splitlines())),
        "none": (None, "A driving license is needed for the whole general public."),
    }
    given = texts | notices
    table = spark.createDataFrame([(path, text) for path, (_, text) in given.items()], "path string, text string")
    found = {r["path"]: r["license"] for r in scan_licenses(table).collect()}
    assert found == {path: license for path, (license, _) in given.items()}
