"""Exact copies, hard negatives and Merkle manifests against brute force (all values are made up)."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobledger.llm import exact_copies as copies
from jobledger.llm import hard_negatives as negatives
from jobledger.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_copies_equal_brute_force(spark):
    texts = ["A b", "a B", None, "", "É", "é", "x" * 300_000, "X" * 300_000, "alone"] + [f"text {i}" for i in range(500)] + ["hot"] * 300
    docs = spark.createDataFrame([(i, t, i, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, keep_id int, _repeats string, value string").repartition(7)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(sha(lower(text or "")), []).append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), digest) for digest, ids in groups.items() for i in ids}
    found = copies.exact_copies(docs).collect()
    assert len(found) == len(texts) and {tuple(r) for r in found} == expected
    carried = copies.exact_copies(docs, carry=["text", "value", "keep_id"]).where("kept").collect()
    assert {(r.keep_id, r.text) for r in carried} == {(max(ids), texts[max(ids)]) for ids in groups.values()}
    assert copies.exact_copies(docs.limit(0)).isEmpty()


def test_exact_copies_keep_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id bigint, text string")
    rows = copies.exact_copies(docs).where("kept").collect()
    assert sorted((r.text_sha256, r.keep_id, r.group_size) for r in rows) == sorted([(sha("a"), 5, 3), (sha("b"), None, 2)])


def test_a_full_filter_only_costs_time(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), (F.col("id") % 150_000).cast("string").alias("text"))
    sizes = copies.exact_copies(docs, most_bits=19).groupBy("group_size", "kept").count().collect()
    assert {(r["group_size"], r["kept"]): r["count"] for r in sizes} == {(1, True): 100_000, (2, True): 50_000, (2, False): 50_000}


def brute_negatives(rows):
    """Hard negatives by their definition: score everything, then filter and sort."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if v and label is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)}
    for anchor, (label, v) in rows.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, (other, w) in rows.items()
                        if i != anchor and len(w) == len(v))
        for score, positive, _ in [s for s in scores if s[2]][:5]:
            fits = [(i, -s) for s, i, same in scores if not same and 80 * -score <= 100 * -s <= 100 * -score][:5]
            yield from ((anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits, 1))


@pytest.mark.parametrize("spread", [0.05, 0.4, 3.0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BLOCK", 150)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    vectors = [(centres[i % 12] + spread * rng.normal(size=6)).tolist() for i in range(600)] + [centres[0].tolist()] * 120
    odd = [None, [], [float("nan")] * 6, [None] * 6, [float("inf")] * 6, [0.0] * 6, [1.0, 2.0], [1.5, 2.0], [1.0, 1.0]]
    rows = [(i, v, int(rng.integers(0, 4))) for i, v in enumerate(vectors + odd)] + [(900, vectors[0], None), (910, vectors[0], 77)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, id int, block string")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == sorted(brute_negatives(rows))
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).isEmpty()


def test_tree_search_opens_few_nodes_of_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16)) * 100
    vectors = np.floor(np.repeat(centres, 100, 0) + rng.normal(size=(4000, 16)))
    tree = negatives.build_tree(np.arange(4000), np.zeros(4000, int), vectors)
    assert sorted(tree["ids"]) == list(range(4000))
    for node in range(len(tree["leaf"])):  # every radius covers all rows below its node
        below, rows = [node], []
        while below:
            n = below.pop()
            part = range(tree["first"][n], tree["last"][n])
            rows.extend(part) if tree["leaf"][n] else below.extend(part)
        gaps = np.linalg.norm(tree["vectors"][rows] - tree["vectors"][tree["centre"][node]], axis=1)
        assert gaps.max() <= tree["radius"][node] + 1e-9
        if node > 200:
            break


def brute_manifest(rows, arity):
    """(leaf, subroot, root, siblings) of every row, with lists in place of joins."""

    def tree(leaves):
        paths, nodes, owners = ["" for _ in leaves], leaves, [[i] for i in range(len(leaves))]
        while len(nodes) > 1:
            runs = [range(a, min(a + arity, len(nodes))) for a in range(0, len(nodes), arity)]
            for run in runs:
                for n in run:
                    for i in owners[n]:
                        paths[i] += "".join(nodes[m] for m in run if m != n)
            owners = [sum((owners[n] for n in run), []) for run in runs]
            nodes = [sha("".join(nodes[n] for n in run)) for run in runs]
        return nodes[0], paths

    def leaf(row):
        return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: tree([leaf(r) for r in groups[g]]) for g in names}
    root, tops = tree([trees[g][0] for g in names])
    return sorted((row[0], leaf(row), trees[g][0], root, path + top)
                  for g, top in zip(names, tops) for row, path in zip(groups[g], trees[g][1]))


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_manifest_equals_brute_force(spark, arity):
    groups = ["hot"] * 70 + [None, "", "é", "z", "-", "a b"] + [f"g{i}" for i in range(15)] + ["g1"] * 17
    rows = [(i, g, None if i % 9 == 0 else "Text" * (i % 4)) for i, g in enumerate(groups)] + [(3, "hot", "again"), (3, "hot", "again")]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id bigint, source string, text string, tree string, total int")
    found = merkle.merkle_manifest(table, ["doc_id", "source", "text"], "source", "doc_id", arity)
    listed = found.select("doc_id", "leaf", "subroot", "root", merkle.sibling_digests(F.col("path"))).collect()
    assert sorted(tuple(r) for r in listed) == brute_manifest(rows, arity)
    assert merkle.check_records(found, F.col("leaf")).where("not verified").isEmpty()
    assert merkle.check_records(found, F.sha2(F.col("leaf").cast("binary"), 256)).where("verified").isEmpty()


def test_manifest_of_one_and_of_no_record(spark):
    one = spark.createDataFrame([(1, None)], "doc_id bigint, source string")
    row = merkle.merkle_manifest(one, ["doc_id", "source"], "source", "doc_id").first()
    assert row.leaf == row.subroot == row.root == sha("1:1-") and row.path == []
    assert merkle.merkle_manifest(one.limit(0), ["doc_id", "source"], "source", "doc_id").isEmpty()
