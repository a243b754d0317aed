"""The ledger as a base plus changes: batches of task messages, then one merged base."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import events as EV
from jobledger.plans.events import RESOLVE_CTE
from jobledger.session import run_folder
from jobledger.sources.keyed import KeyedLedger
from jobledger.sources.ledger import read_raw_events, read_table
from jobledger.streaming.monitor import add_events


def ledger_summary(ledger: KeyedLedger, before: int) -> DataFrame:
    """One row per job: its state rows, those added by messages, its current state and completed flag.

    Rows that tie on event and arrival time count by origin (added ones win), then by state or id.
    """
    added = F.col("origin").isNotNull()
    newest = F.struct("sent_at", "created_at", added.alias("added"), F.when(added, F.col("state")).otherwise(F.col("id")).alias("tie"), "state")
    per_job = ledger.read("job_state", before).groupBy(F.col("job_id").alias("id")).agg(
        F.count(F.lit(1)).alias("state_rows"), F.count_if(added).alias("added"), F.max(newest).alias("now"))
    return ledger.read("jobs", before).join(per_job, "id", "left").select(
        "id", "organization_id", F.coalesce("state_rows", F.lit(0)).alias("state_rows"), F.coalesce("added", F.lit(0)).alias("added"),
        "now.state", F.col("now.sent_at").alias("state_sent_at"), "completed")


def apply_in_batches(spark: SparkSession, base: str, batches: int) -> KeyedLedger:
    """A keyed copy of the ledger with all task messages applied in ``batches`` steps, by time of receipt."""
    ledger = KeyedLedger(spark, os.path.join(run_folder(spark, "incremental_ledger"), "ledger"))
    ledger.create({name: read_table(spark, base, name) for name in ("jobs", "job_state", "organization_quota")})
    received = F.unix_micros("received_at")
    messages = read_raw_events(spark, base)
    shares = [n / batches for n in range(1, batches)]
    cuts = (messages.agg(F.percentile_approx(received, shares).alias("c")).first()["c"] or []) if shares else []
    edges = [None, *cuts, None]
    for n, (low, high) in enumerate(zip(edges, edges[1:])):
        part = messages if low is None else messages.where(received > low)
        part = part if high is None else part.where(received <= high)
        decoded = EV.decode_task_events(part).persist()
        if not decoded.isEmpty():
            applied = add_events(ledger, decoded, n)
            for table, rows in (("jobs", applied["jobs"]), ("job_state", applied["new_states"])):
                ledger.write_change(table, rows, n)
            for frame in applied["cached"]:
                frame.unpersist()
        decoded.unpersist()
    return ledger


def incremental_ledger(spark: SparkSession, base: str, batches: int = 3) -> DataFrame:
    """Every job after all task messages were added batch by batch and merged into a new base."""
    ledger = apply_in_batches(spark, base, batches)
    ledger.compact(batches)
    return ledger_summary(ledger, batches)


INCREMENTAL_LEDGER_SQL = "WITH " + RESOLVE_CTE + """,
trip AS (SELECT job_id, state, sent_at, min(received_at) AS created_at FROM res WHERE error IS NULL GROUP BY 1, 2, 3),
fresh AS (SELECT * FROM trip t WHERE NOT EXISTS (
  SELECT 1 FROM job_state s WHERE s.job_id = t.job_id AND s.state = t.state AND s.sent_at = t.sent_at)),
both_logs AS (SELECT job_id, state, sent_at, created_at, false AS is_new, id AS tie FROM job_state UNION ALL
         SELECT job_id, state, sent_at, created_at, true, state FROM fresh),
ranked AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY sent_at DESC, created_at DESC, is_new DESC, tie DESC) AS n
           FROM both_logs),
per AS (SELECT job_id, count(*) AS state_rows, count(*) FILTER (WHERE is_new) AS added, max(state) FILTER (WHERE n = 1) AS state,
               max(sent_at) FILTER (WHERE n = 1) AS state_sent_at,
               coalesce(bool_or(state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST')) FILTER (WHERE is_new), false) AS done
        FROM ranked GROUP BY job_id)
SELECT j.id, j.organization_id, coalesce(state_rows, 0) AS state_rows, coalesce(added, 0) AS added, state, state_sent_at,
       j.completed OR coalesce(done, false) AS completed
FROM jobs j LEFT JOIN per ON per.job_id = j.id
"""
