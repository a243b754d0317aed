"""What the state log says about the past: load of each organization over time, and fairness of launches.

Both follow from state spans: a state row holds until the job's next row.  Spans become changes at
their two ends, and running totals over the changes give every instant's counts without pairing spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.ranking import rank_within
from jobledger.functions.running import running
from jobledger.functions.states import IN_MOTION, is_in
from jobledger.functions.timeutil import ts_lit
from jobledger.session import cut_lineage

DAY = 86_400_000_000


def state_spans(jobs: DataFrame, states: DataFrame) -> DataFrame:
    """Every state row of a known job with the ``previous_state`` and, in microseconds, when it began and ended.

    Rows follow each other by (sent_at, created_at, id); ``until`` is null for a job's last row.
    """
    rows = states.select("id", "job_id", "state", F.unix_micros("sent_at").alias("since"), "created_at")
    spans = running(rows, ["job_id"], ["since", "created_at", "id"], following=["since"], preceding=["state"])
    j = jobs.select(F.col("id").alias("_id"), "organization_id", "user_id")
    return spans.join(j, spans["job_id"] == j["_id"]).drop("_id", "created_at").withColumnRenamed("next_since", "until")


def org_concurrency(jobs: DataFrame, states: DataFrame, quotas: DataFrame, as_of) -> DataFrame:
    """Per organization and UTC day: how many jobs were in motion at once, and how long the quota was full.

    ``peak`` is the greatest number at one instant, ``job_seconds`` their time in motion and ``full_seconds`` the
    time with at least one and at least ``slots_allowed`` jobs in motion; both latter are null without a
    quota.  Time from ``as_of`` on is left out, and so are days without any time in motion.
    """
    end = F.unix_micros(ts_lit(as_of))
    moving = state_spans(jobs, states).where(is_in(F.col("state"), IN_MOTION)).select(
        "organization_id", "since", F.least(F.coalesce("until", end), end).alias("until")).where("since < until")
    # Both ends of all spans, read twice below.
    changes = cut_lineage(moving.select("organization_id", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("jobs")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("jobs")))).alias("c"))
        .groupBy("organization_id", "c.at").agg(F.sum("c.jobs").alias("jobs")))
    # A change of nothing at every midnight keeps each stretch of time within one day.
    reach = changes.groupBy("organization_id").agg(F.floor(F.min("at") / DAY).alias("a"), F.floor(F.max("at") / DAY).alias("b"))
    midnights = reach.select("organization_id", F.explode(F.sequence(F.col("a") * DAY, F.col("b") * DAY, F.lit(DAY))).alias("at"),
                             F.lit(0).cast("bigint").alias("jobs"))
    instants = changes.union(midnights).groupBy("organization_id", "at").agg(F.sum("jobs").alias("jobs"))
    steps = running(instants, ["organization_id"], ["at"], sums=["jobs"], following=["at"]).where("jobs > 0")
    q = quotas.select("organization_id", "slots_allowed")
    length = F.col("next_at") - F.col("at")
    per_day = steps.join(q, "organization_id", "left").groupBy(
        "organization_id", F.date_from_unix_date(F.floor(F.col("at") / DAY).cast("int")).alias("day")).agg(
        F.max("jobs").alias("peak"), F.sum(F.col("jobs") * length).alias("busy"), F.first("slots_allowed").alias("slots_allowed"),
        F.sum(F.when(F.col("jobs") >= F.col("slots_allowed"), length).otherwise(F.lit(0))).alias("full"))
    return per_day.select("organization_id", "day", "peak", (F.col("busy") / 1e6).alias("job_seconds"), "slots_allowed",
                          F.when(F.col("slots_allowed").isNotNull(), F.col("full") / 1e6).alias("full_seconds"))


def fairness_audit(jobs: DataFrame, states: DataFrame) -> DataFrame:
    """Past launches, and how many waiting users of the organization each one passed over.

    A launch is a SUBMITTED row right after an AVAILABLE one.  It passes over every other user who had a
    job waiting and whose previous launch was earlier than that of the launching user (never counts as
    earliest).  Jobs without a user neither launch nor wait.

    Each user's waiting time is cut where their previous launch changes, so a piece has one such time.
    A launch then counts the pieces that contain it and have an earlier one: pieces begun less pieces ended,
    summed over the dyadic blocks that cover the earlier launch times.
    """
    spans = state_spans(jobs, states).where("user_id is not null")
    user = ["organization_id", "user_id"]
    launched = (F.col("state") == "SUBMITTED") & (F.col("previous_state") == "AVAILABLE")
    waiting = (F.col("state") == "AVAILABLE") & (F.coalesce("until", F.lit(1 << 62)) > F.col("since"))
    rows = cut_lineage(spans.where(launched | waiting).withColumn("launched", launched))
    none = F.lit(None).cast("bigint")

    def at(time, jobs_waiting, launch):
        return F.struct(time.alias("at"), F.lit(jobs_waiting).cast("bigint").alias("waiting"), launch.alias("launch"))

    launches = rows.where("launched")
    since, until = F.col("since"), F.col("until")
    # A launch counts as previous one only after its own instant; that instant is a step too, to be looked up.
    steps = rows.where("not launched").select(*user, F.explode(F.array(at(since, 1, none), at(until, -1, none))).alias("s")).union(
        launches.select(*user, F.explode(F.array(at(since, 0, none), at(since + 1, 0, since))).alias("s")))
    steps = steps.where("s.at is not null").groupBy(*user, "s.at").agg(F.sum("s.waiting").alias("waiting"), F.max("s.launch").alias("launch"))
    steps = cut_lineage(running(steps, user, ["at"], sums=["waiting"], maxima=["launch"], following=["at"]).withColumn(
        "launch", F.coalesce("launch", F.lit(-(1 << 62)))))

    times = rank_within(steps.select("organization_id", "launch").distinct(), ["organization_id"], ["launch"], "rank").withColumn(
        "rank", F.col("rank") - 1)
    # One number per organization goes to every task: joined by key, the largest organization would be one task's.
    top = times.groupBy("organization_id").agg((F.length(F.bin(F.max("rank"))) - 1).alias("top"))
    ranked = steps.join(times, ["organization_id", "launch"]).join(F.broadcast(top), "organization_id")
    filed = ranked.withColumn("level", F.explode(F.sequence(F.lit(0), "top"))).withColumn("block", F.expr("shiftright(rank, level)"))
    pieces = filed.where("waiting > 0 and block % 2 = 0").select("organization_id", "level", "block", F.explode(F.array(
        F.struct("at", F.lit(1).alias("n")), F.struct(F.col("next_at").alias("at"), F.lit(-1).alias("n")))).alias("p")).where(
        "p.at is not null").select("organization_id", "level", "block", "p.at", F.col("p.n").cast("bigint").alias("n"))
    asked = filed.where("block % 2 = 1").join(launches.select(*user, since.alias("at")).distinct(), [*user, "at"], "left_semi").select(
        "organization_id", "level", (F.col("block") - 1).alias("block"), "at", "rank")
    counts = pieces.groupBy("organization_id", "level", "block", "at").agg(F.sum("n").alias("n"), F.lit(None).cast("array<bigint>").alias("ranks")).union(
        asked.groupBy("organization_id", "level", "block", "at").agg(F.lit(0).cast("bigint").alias("n"), F.collect_set("rank").alias("ranks")))
    counts = counts.groupBy("organization_id", "level", "block", "at").agg(F.sum("n").alias("n"), F.first("ranks", ignorenulls=True).alias("ranks"))
    passed = (running(counts, ["organization_id", "level", "block"], ["at"], sums=["n"]).where("ranks is not null")
              .select("organization_id", "at", F.explode("ranks").alias("rank"), "n")
              .groupBy("organization_id", "at", "rank").agg(F.sum("n").alias("passed_over")))
    own = ranked.select(*user, "at", "rank")
    found = launches.withColumnRenamed("since", "at").join(own, [*user, "at"]).join(passed, ["organization_id", "at", "rank"], "left")
    return found.select(F.col("id").alias("state_id"), "job_id", *user, F.timestamp_micros("at").alias("sent_at"),
                        F.coalesce("passed_over", F.lit(0)).alias("passed_over"))
