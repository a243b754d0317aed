"""Audits of the state log: arrival lag, redelivered copies and out-of-order arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.ranking import global_rank
from jobledger.functions.running import running
from jobledger.functions.states import TERMINAL, is_in
from jobledger.session import cut_lineage


def arrival_lag_quantiles(states: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state: row count, approximate p50/p90/p99 and the exact maximum of the arrival lag.

    The lag is created_at minus sent_at in seconds.  ``percentile_approx`` keeps a
    mergeable sketch per partition, so the percentiles are computed without sorting
    any state's rows in one place; with ``accuracy`` 10,000 the rank error is at most
    0.01% of the rows.
    """
    lag = (F.unix_micros("created_at") - F.unix_micros("sent_at")).cast("double") / 1e6
    s = states.select("state", lag.alias("lag"))
    agg = s.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("lag").alias("max_lag"))
    return agg.select("state", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "max_lag")


def state_log_dedup(states: DataFrame) -> DataFrame:
    """One row per recorded event (job, state, event time), with its copies counted."""
    agg = states.groupBy("job_id", "state", "sent_at").agg(
        F.min(F.struct("created_at", "id")).alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select("job_id", "state", "sent_at", F.col("f.created_at").alias("created_at"),
                      F.col("f.id").alias("state_id"), "copies")


def out_of_order_arrivals(states: DataFrame) -> DataFrame:
    """State rows that arrived after a newer event of the same job.

    A row r is overtaken by every row s of its job with ``s.sent_at > r.sent_at`` and
    ``s.created_at < r.created_at``; ``overtaken_by`` counts them.  This is a
    dominance count, computed without pairing rows and without sorting any job in
    one task (one job may hold a large share of the log):

    1. each job's distinct event times are ranked (0-based), so "later event" is
       "greater rank", and every row is filed under the dyadic block of its rank at
       each level 0..log2(ranks) (the element side);
    2. the ranks above r are covered, at each level, by at most one block: the right
       sibling of r's ancestor when that ancestor is a left child (the probe side);
    3. for a probe, the elements of its block that arrived strictly earlier are the
       running count of elements by (arrival, probes first); summed over levels this
       is ``overtaken_by``.

    Ranks and counts come from global sorts, so even the top block of the busiest
    job is split over many tasks.  Work is ``O(n log n)`` rows, which therefore carry
    numbers instead of the ids of jobs and rows.
    """
    s = states.select(F.col("id").alias("state_id"), "job_id", "state", "sent_at", "created_at",
                      F.unix_micros("sent_at").alias("_sent"), F.unix_micros("created_at").alias("_arr"))
    times = global_rank(s.select("job_id", "_sent").distinct(), ["job_id", "_sent"], "_place")
    # A job's first place is its number.  A job whose events all have one time has no later ones.
    jobs = times.groupBy("job_id").agg(F.min("_place").alias("_job"), (F.max("_place") - F.min("_place")).alias("_top")).where("_top > 0")
    rows = cut_lineage(s.join(times, ["job_id", "_sent"]).join(jobs, "job_id").withColumn("_rank", F.col("_place") - F.col("_job"))
                       .drop("_sent", "_place").withColumn("_number", F.monotonically_increasing_id()))
    filed = rows.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.length(F.bin("_top")) - 1))).withColumn(
        "_anc", F.expr("shiftright(_rank, _lvl)"))
    # Odd blocks are right siblings: their rows are elements.  Rows of even ones probe the block to the
    # right, unless it starts above the job's top rank.
    is_element = F.col("_anc") % 2 == 1
    filed = filed.where(is_element | (F.expr("shiftleft(_anc + 1, _lvl)") <= F.col("_top"))).select(
        "_job", "_lvl", F.when(is_element, F.col("_anc")).otherwise(F.col("_anc") + 1).alias("_blk"), "_arr",
        is_element.cast("bigint").alias("_elem"), "_number")
    counted = running(filed.withColumn("_earlier", F.col("_elem")), ["_job", "_lvl", "_blk"], ["_arr", "_elem", "_number"], sums=["_earlier"])
    totals = counted.where("_elem = 0 and _earlier > 0").groupBy("_number").agg(F.sum("_earlier").alias("overtaken_by"))
    return rows.join(totals, "_number").select(
        "state_id", "job_id", "state", "sent_at", "created_at", F.col("overtaken_by").cast("bigint"))


def job_milestones(jobs: DataFrame, states: DataFrame) -> DataFrame:
    """Per job with state rows: when it was created, first submitted, first running and first finished.

    Times are first event times of each kind; ``finished`` is the first terminal
    state (NOT_PROCESSING, SUCCEEDED, FAILED or LOST).  One aggregation over the log.
    """
    first = states.groupBy("job_id").agg(
        F.min(F.when(F.col("state") == "SUBMITTED", F.col("sent_at"))).alias("first_submitted"),
        F.min(F.when(F.col("state") == "RUNNING", F.col("sent_at"))).alias("first_running"),
        F.min(F.when(is_in(F.col("state"), TERMINAL), F.col("sent_at"))).alias("finished"))
    j = jobs.select(F.col("id").alias("job_id"), "organization_id", "payload_id", "created_at")
    return j.join(first, "job_id", "inner")


def job_latency(jobs: DataFrame, states: DataFrame, payloads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per organization and payload kind: how long jobs wait for a launch and how long they run.

    ``wait`` is first submission minus creation, ``run`` is the first terminal state
    minus the first submission, both in seconds; percentiles are approximate (rank
    error at most 0.01% of the jobs) and computed from mergeable sketches.
    """
    m = job_milestones(jobs, states)
    p = payloads.select(F.col("id").alias("payload_id"), "kind")
    m = m.join(p, "payload_id", "left")
    wait = (F.unix_micros("first_submitted") - F.unix_micros("created_at")).cast("double") / 1e6
    run = (F.unix_micros("finished") - F.unix_micros("first_submitted")).cast("double") / 1e6
    m = m.select("organization_id", "kind", "finished", wait.alias("wait"), run.alias("run"))
    agg = m.groupBy("organization_id", "kind").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("finished").alias("finished"),
        F.count("wait").alias("launched"),
        F.percentile_approx("wait", [0.5, 0.9], accuracy).alias("w"),
        F.percentile_approx("run", [0.5, 0.9], accuracy).alias("r"))
    return agg.select("organization_id", "kind", "jobs", "launched", "finished",
                      F.col("w")[0].alias("wait_p50"), F.col("w")[1].alias("wait_p90"),
                      F.col("r")[0].alias("run_p50"), F.col("r")[1].alias("run_p90"))
