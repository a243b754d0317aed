"""Audits against brute-force versions: lag percentiles, dedup, dominance counts, ranks."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobledger.functions.ranking import global_rank, rank_within
from jobledger.operators import audit as AU
from jobledger.sources.ledger import SCHEMAS, read_table
from tests.conftest import table_dir

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def random_log(spark, seed=3, jobs=12, hot_rows=300):
    """A made-up state log with one hot job and random arrival delays."""
    rng = random.Random(seed)
    rows = []
    for j in range(jobs):
        n = hot_rows if j == 0 else rng.randint(1, 12)
        for i in range(n):
            sent = T0 + timedelta(seconds=rng.randint(0, 50))
            created = sent + timedelta(seconds=rng.randint(-5, 40))
            rows.append((f"s{j}-{i}", f"job-{j}", rng.choice(["RUNNING", "PENDING", "FAILED"]), sent, created))
    return spark.createDataFrame(rows, SCHEMAS["job_state"]), rows


def test_out_of_order_counts_equal_brute_force(spark):
    df, rows = random_log(spark)
    got = {r.state_id: r.overtaken_by for r in AU.out_of_order_arrivals(df).collect()}
    want = {}
    for r in rows:
        n = sum(1 for s in rows if s[1] == r[1] and s[3] > r[3] and s[4] < r[4])
        if n:
            want[r[0]] = n
    assert got == want


def test_dedup_counts_every_row_once(spark):
    df, rows = random_log(spark)
    out = AU.state_log_dedup(df)
    assert out.agg(F.sum("copies")).first()[0] == len(rows)
    keys = {(r[1], r[2], r[3]) for r in rows}
    assert out.count() == len(keys)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lag_percentiles_within_one_percent_of_rank(spark, tables):
    states = read_table(spark, table_dir(tables), "job_state")
    got = {r.state: r for r in AU.arrival_lag_quantiles(states).collect()}
    lags = {}
    for r in states.select("state", ((F.unix_micros("created_at") - F.unix_micros("sent_at")) / 1e6).alias("lag")
                           ).collect():
        lags.setdefault(r.state, []).append(r.lag)
    for name, values in lags.items():
        values.sort()
        row = got[name]
        assert row.rows == len(values) and row.max_lag == values[-1]
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (name, q, value)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_rank_within_equals_row_number(spark):
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.randint(0, 30)}", rng.randint(0, 1000), i)
            for i in range(3000)]
    rows.append((None, 5, 99999))
    df = spark.createDataFrame(rows, "grp string, v int, id int")
    got = {r.id: r.rank for r in rank_within(df, ["grp"], ["v", "id"]).collect()}
    w = Window.partitionBy("grp").orderBy("v", "id")
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want
    g = {r.id: r.global_rank for r in global_rank(df, ["grp", "v", "id"]).collect()}
    assert sorted(g.values()) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("tables", ["odd"])
def test_job_latency_counts_and_percentiles(spark, tables):
    base = table_dir(tables)
    jobs, states, payloads = (read_table(spark, base, n) for n in ("jobs", "job_state", "payloads"))
    got = {(r.organization_id, r.kind): r for r in AU.job_latency(jobs, states, payloads).collect()}
    m = AU.job_milestones(jobs, states).join(
        payloads.select(F.col("id").alias("payload_id"), "kind"), "payload_id", "left").collect()
    groups = {}
    for r in m:
        groups.setdefault((r.organization_id, r.kind), []).append(r)
    assert set(groups) == set(got)
    for key, rows in groups.items():
        g = got[key]
        assert g.jobs == len(rows)
        assert g.finished == sum(1 for r in rows if r.finished is not None)
        waits = sorted((r.first_submitted - r.created_at).total_seconds() for r in rows if r.first_submitted)
        assert g.launched == len(waits)
        if waits:
            target = math.ceil(0.5 * len(waits))
            ranks = [i + 1 for i, v in enumerate(waits) if abs(v - g.wait_p50) < 1e-6]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(waits))
