"""Which waiting jobs may start, and in what fair order.

A job may start when it is AVAILABLE, its organization runs fewer in-motion jobs than
its quota allows, and no in-motion job of the organization works on the same package.
Jobs with no user, and organizations without a quota row, take no part at all: they
neither qualify nor occupy a slot.  Null packages of one organization form a single
group that blocks itself.

Per-organization counts are computed as grouped aggregations and joined back, never
as windows over a whole organization, since one organization may hold a large share
of all jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.ranking import rank_within
from jobledger.functions.states import IN_MOTION, is_in
from jobledger.operators.views import last_submitted, state_rollup, states_of
from jobledger.session import cut_lineage


def scheduling_pool(jobs: DataFrame, states: DataFrame, payloads: DataFrame, quotas: DataFrame) -> DataFrame:
    """Open jobs with state rows, a payload, a user and a quota row for the organization.

    The state log is cut to the open jobs before it is aggregated.
    """
    open_jobs = jobs.where(~F.col("completed") & F.col("user_id").isNotNull()).select(
        "id", "payload_id", "organization_id", "user_id")
    roll = state_rollup(states_of(states, open_jobs)).select("job_id", "state", "state_sent_at")
    p = payloads.select(F.col("id").alias("pid"), "package_id")
    q = quotas.select("organization_id", "slots_allowed")
    return (open_jobs.join(roll, open_jobs["id"] == roll["job_id"], "inner")
            .join(p, F.col("payload_id") == p["pid"], "inner")
            .join(q, "organization_id", "inner")
            .select("id", "organization_id", "user_id", "package_id", "state", "state_sent_at", "slots_allowed"))


def eligible_from_pool(pool: DataFrame, last_sub: DataFrame) -> DataFrame:
    motion = pool.where(is_in(F.col("state"), IN_MOTION))
    per_org = motion.groupBy("organization_id").agg(F.count(F.lit(1)).alias("in_motion"))
    busy = motion.select(F.col("organization_id").alias("b_org"), F.col("package_id").alias("b_pkg")).distinct()
    avail = pool.where(F.col("state") == "AVAILABLE")
    out = (avail.join(per_org, "organization_id", "left")
           .withColumn("in_motion", F.coalesce("in_motion", F.lit(0)).cast("bigint"))
           .where(F.col("in_motion") < F.col("slots_allowed")))
    out = out.join(busy, (out["organization_id"] == busy["b_org"]) & out["package_id"].eqNullSafe(busy["b_pkg"]),
                   "left_anti")
    out = out.join(last_sub, ["organization_id", "user_id"], "left")
    return out.select("id", "organization_id", "user_id", "package_id", F.col("state_sent_at").alias("sent_at"),
                      "in_motion", "slots_allowed", "last_submitted")


def scheduling_inputs(jobs: DataFrame, states: DataFrame, payloads: DataFrame, quotas: DataFrame):
    """The pool, and the last submission of each user with a waiting job.

    The pool is read by several branches (counts in motion, busy packages, waiting jobs), so
    it is checkpointed; it grows with the open jobs, not with the ledger.
    """
    pool = cut_lineage(scheduling_pool(jobs, states, payloads, quotas))
    waiting = pool.where(F.col("state") == "AVAILABLE").select("organization_id", "user_id").distinct()
    theirs = jobs.join(waiting, ["organization_id", "user_id"], "left_semi")
    return pool, last_submitted(theirs, states, by_user=True)


def eligible_jobs(jobs: DataFrame, states: DataFrame, payloads: DataFrame, quotas: DataFrame) -> DataFrame:
    """Waiting jobs that may start now, with the fields fair ordering needs."""
    pool, last_sub = scheduling_inputs(jobs, states, payloads, quotas)
    return eligible_from_pool(pool, last_sub)


def max_free_slots(quotas: DataFrame) -> int:
    """Upper bound of any organization's free slots: the largest quota (one number)."""
    row = quotas.agg(F.max("slots_allowed").alias("m")).first()
    return max(int(row["m"] or 0), 0)


def fair_share(eligible: DataFrame) -> DataFrame:
    """Select in one pass the waiting jobs that fit, users taking turns.

    1. keep the first row per (organization, package) by (last_submitted, sent_at, id);
    2. ``turn`` numbers each user's rows by (sent_at, id);
    3. ``slot`` numbers each organization's rows by (turn, last_submitted, sent_at, id);
    4. keep ``slot <= slots_allowed - in_motion``.

    Both numbers come from global sorts, so neither a busy user nor an organization with a
    large quota is sorted in one task.
    """
    first = eligible.groupBy("organization_id", "package_id").agg(
        F.min(F.struct("last_submitted", "sent_at", "id", "user_id", "in_motion", "slots_allowed")).alias("f"))
    first = first.select("organization_id", "package_id", "f.*")
    free = F.col("slots_allowed") - F.col("in_motion")
    turns = rank_within(first, ["organization_id", "user_id"], ["sent_at", "id", "package_id"], "turn").where(
        F.col("turn") <= free)  # a slot number is never below the turn
    slots = rank_within(turns, ["organization_id"], ["turn", "last_submitted", "sent_at", "id", "package_id"],
                        "slot").where(F.col("slot") <= free)
    load = ((F.col("in_motion") + F.col("slot") - 1).cast("double") / F.col("slots_allowed").cast("double"))
    return slots.select("id", "organization_id", "user_id", "package_id", F.col("turn").cast("int").alias("turn"),
                        F.col("slot").cast("int").alias("slot"), "last_submitted", "sent_at", load.alias("load"))


LAUNCH_ORDER = ("turn", "last_submitted", "load", "sent_at", "id")


def next_jobs(eligible: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` next jobs to launch by fair ordering: least recently served user first,
    then the least loaded organization, then the oldest event, then id."""
    load = F.try_divide(F.col("in_motion").cast("double"), F.col("slots_allowed").cast("double"))
    return (eligible.withColumn("_load", load)
            .orderBy("last_submitted", "_load", "sent_at", "id").limit(k)
            .select("id", "organization_id", "user_id", "package_id", "last_submitted", "in_motion",
                    "slots_allowed", "sent_at"))


def quota_utilization(jobs: DataFrame, states: DataFrame, payloads: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per organization with a quota: in motion, free slots, waiting, eligible and selected."""
    pool, last_sub = scheduling_inputs(jobs, states, payloads, quotas)
    eligible = eligible_from_pool(pool, last_sub)
    selected = fair_share(eligible)
    counts = pool.groupBy("organization_id").agg(
        F.count_if(is_in(F.col("state"), IN_MOTION)).alias("in_motion"),
        F.count_if(F.col("state") == "AVAILABLE").alias("waiting"))
    el = eligible.groupBy("organization_id").agg(F.count(F.lit(1)).alias("eligible"))
    se = selected.groupBy("organization_id").agg(F.count(F.lit(1)).alias("selected"))
    q = quotas.select("organization_id", "slots_allowed")
    out = q.join(counts, "organization_id", "left").join(el, "organization_id", "left").join(
        se, "organization_id", "left")
    zero = F.lit(0).cast("bigint")
    in_motion = F.coalesce("in_motion", zero)
    return out.select(
        "organization_id", "slots_allowed", in_motion.alias("in_motion"),
        F.greatest(F.col("slots_allowed").cast("bigint") - in_motion, zero).alias("free_slots"),
        F.coalesce("waiting", zero).alias("waiting"), F.coalesce("eligible", zero).alias("eligible"),
        F.coalesce("selected", zero).alias("selected"))
