"""Archives, URL rules and vector links on small tables with odd rows (all values are made up)."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import tempfile

import numpy as np
import pytest

from jobledger.llm import url_rules, vector_links, warc


def test_archives_round_trip(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nb" * 5000, "<p>é</p>", "x"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i} x" if i else None, h, "d") for i, h in enumerate(html)],
                                  "page_id bigint, url string, html string, digest string")
    archives = warc.write_archives(pages, tempfile.mkdtemp(prefix="archives-"))
    rows = warc.read_archives(archives).orderBy("page_id").collect()
    raw = [(h or "").encode() for h in html]
    assert [r.payload_bytes for r in rows] == [len(x) for x in raw]
    assert [r.payload_digest for r in rows] == [base64.b32encode(hashlib.sha1(x).digest()).decode() for x in raw]
    assert [r.refers_to for r in rows] == [5, 2, None, 5, None, None, None]
    assert [r.payload for r in rows if r.record_type == "response"] == [raw[i] for i in (2, 4, 5, 6)]
    assert warc.read_archives(warc.write_archives(pages.limit(0), tempfile.mkdtemp())).isEmpty()
    path = archives.first().path
    with open(path.removeprefix("file:"), "rb") as source:
        whole = source.read()
    cut = tempfile.mktemp(suffix=".warc.zst")
    with open(cut, "wb") as sink:
        sink.write(whole[:-3])
    assert warc.read_archives(spark.createDataFrame([(cut,)], "path string")).where("error is not null").count() == 1


@pytest.mark.parametrize("at", [0, 1, 4, 5, 9, 40, -2])
def test_a_damaged_record_costs_only_itself(spark, at):
    """One byte of the eighth of 20 made-up records is changed on purpose."""
    pages = spark.createDataFrame([(i, "http://a.example/", f"<p>{i}</p>" * 99 * i) for i in range(20)], "page_id bigint, url string, html string")
    path = warc.write_archives(pages.coalesce(1), tempfile.mkdtemp(prefix="archives-")).first().path
    with open(path.removeprefix("file:"), "rb") as source:
        whole = bytearray(source.read())
    head = 8 + struct.unpack("<I", whole[4:8])[0]
    starts = [m.start() for m in re.finditer(re.escape(warc.ZSTD_MAGIC), whole) if m.start() >= head]
    assert len(starts) == 20
    whole[(starts[7] if at >= 0 else starts[8]) + at] ^= 0x55
    damaged = os.path.join(tempfile.mkdtemp(prefix="archives-"), "damaged.warc.zst")
    with open(damaged, "wb") as sink:
        sink.write(whole)
    rows = warc.read_archives(spark.createDataFrame([(damaged,)], "path string")).collect()
    assert len(rows) == 20 and sum(r.error is not None for r in rows) == 1
    assert len({r.page_id for r in rows if r.error is None}) == 19


def test_url_rules_equal_brute_force(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("example.com", "/en/a/b", "block"), ("net", "/es/", "block"), (None, "/", "block")]
    urls = [None, "", "example.com/en/", "http://WWW.Example.com/en/x?y", "http://example.com/en/a/bc#z", "https://a.b.net/es/",
            "http://example.com", "http://myexample.com/en/", "ftp://x.example.com/en/a/", "http://net/es/?q", "http://a.org//"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls * 2)], "page_id bigint, url string, host string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    for row in found.collect():
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (row.rule, row.verdict) == best[1:], row
    assert found.count() == len(pages.collect())


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 24))
    vectors = [(c + rng.normal(size=24) * s).tolist() for c in centres for s in (0, 0, .15, .25, .3)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1e-200] * 24, [1e200] * 24, [1.0]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    found = vector_links.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, weight int"))
    sound = {i: np.array(v) / np.abs(v).max() for i, v in enumerate(vectors)} | {106: np.ones(24), 107: np.ones(24)}
    near = {i: {j for j, b in sound.items() if i != j and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= .95} for i, a in sound.items()}
    smallest = {i: i for i, *_ in rows}
    for _ in range(9):
        smallest = {i: min([s, *(smallest[j] for j in near.get(i, ()))]) for i, s in smallest.items()}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        i: (len(near.get(i, ())), s, s == i) for i, s in smallest.items()}
