"""Refreshes, manifests, keyed ledgers and running totals on small hand-built inputs (all values made up)."""

from __future__ import annotations

import json
import os
import random
import tempfile

import pytest

from jobledger.functions.running import running
from jobledger.operators.packages import parse_payloads
from jobledger.plans import incremental
from jobledger.sources.ledger import read_table
from tests.conftest import table_dir
from tests.ledger_builder import frame, jid, job, ledger, payload, state, ts


def address(n):
    return f"jobs/{jid(n)}/manifest.json"


def manifest(n, kind="workflow", org=1, content=None, job_id=None):
    return json.dumps({"type": kind, "importId": job_id or jid(n), "organizationId": org, "content": content or {}})


def test_running_values_equal_a_loop(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), i, rng.randrange(9), rng.choice([None, rng.randrange(99)])) for i in range(400)]
    table = spark.createDataFrame(rows, "k string, i int, n bigint, m int").repartition(5)
    found = running(table, ["k"], ["i"], sums=["n"], maxima=["m"], following=["i"], preceding=["i"]).collect()
    expected = []
    for key in "ab":
        own, total, most = [r for r in rows if r[0] == key], 0, None
        for at, (_, i, n, m) in enumerate(own):
            total, most = total + n, max((x for x in (most, m) if x is not None), default=None)
            expected.append((key, i, total, most, own[at + 1][1] if at + 1 < len(own) else None, own[at - 1][1] if at else None))
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_channels_must_be_a_list(spark):
    values = [[], ["a"], None, "text", "[1,2]", '["a"]', {"a": [1]}, 5]
    rows = [(i, "append", json.dumps({"packageId": 1, "channels": v}), 1, ts(), ts()) for i, v in enumerate(values)]
    found = parse_payloads(frame(spark, "payloads", rows)).orderBy("id").collect()
    assert [(r.is_append, r.n_channels) for r in found] == [(True, 0), (True, 1)] + [(False, None)] * 6


def test_split_of_messages_does_not_matter(spark):
    base = table_dir("sf0.001")
    once, often = (sorted(map(str, incremental.ledger_summary(incremental.apply_in_batches(spark, base, n), n).collect())) for n in (1, 2))
    assert once == often
