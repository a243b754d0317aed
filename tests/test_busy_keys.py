"""Jobs, organizations and missing keys that hold a large share of the rows do not end up in one task."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from jobledger.operators import audit as AU
from jobledger.operators.events import accepted_events, match_task_events
from jobledger.operators.history import fairness_audit
from tests.ledger_builder import frame, jid, job, ledger, payload, state, ts


@pytest.fixture
def plain_shuffles(spark):
    """Every join shuffles, and small partitions are not merged afterwards."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def largest_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_messages_of_a_busy_job_are_spread(spark, plain_shuffles):
    # Made-up decoded messages: most of job 1, some without a job, some of an unknown one.
    kind = F.col("id") % 10
    decoded = spark.range(60_000).select(
        F.col("id").cast("string").alias("message_id"), F.lit(ts(1)).alias("received_at"),
        F.when(kind == 0, F.lit(None)).when(kind == 1, F.lit(jid(9))).otherwise(F.lit(jid(1))).alias("job_id"), F.lit("RUNNING").alias("state"),
        F.lit("t").alias("task_arn"), F.lit("c").alias("cluster_arn"), F.lit(ts(0)).alias("sent_at"), F.lit("m").alias("manifest_uri"),
        F.when(kind == 0, "undecodable body").alias("error")).persist()
    jobs = frame(spark, "jobs", [job(1), job(2)])
    even = match_task_events(decoded, jobs, persisted=True)
    assert "body" not in even.columns and largest_share(even) < 0.5
    assert {r["stage"]: r["count"] for r in even.groupBy("stage").count().collect()} == {"accepted": 48_000, "decode": 6_000, "resolve": 6_000}
    assert accepted_events(even).exceptAll(accepted_events(match_task_events(decoded, jobs))).isEmpty()
    decoded.unpersist()


def test_fairness_does_not_shuffle_by_organization_alone(spark, plain_shuffles, capsys):
    book = ledger(spark, jobs=[job(1), job(2, user=2)], states=[state(1, "AVAILABLE", 0), state(1, "SUBMITTED", 5), state(2, "AVAILABLE", 1)])
    audit = fairness_audit(book["jobs"], book["job_state"])
    audit.explain()
    assert "BroadcastHashJoin [organization_id" in capsys.readouterr().out
    assert [r["passed_over"] for r in audit.collect()] == [0]


def test_arrivals_are_counted_on_numbers(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(AU, "running", lambda df, *a, real=AU.running, **b: counted.append(df) or real(df, *a, **b))
    late = [state(1, "RUNNING", 0, created=9), state(1, "SENT", 1, created=1), state(1, "LOST", 2, created=2), state(1, "FAILED", 2, created=9)]
    found = AU.out_of_order_arrivals(frame(spark, "job_state", late)).collect()
    assert [(r["state"], r["overtaken_by"]) for r in found] == [("RUNNING", 2)]
    assert {kind for _, kind in counted[0].dtypes} <= {"int", "bigint"}
