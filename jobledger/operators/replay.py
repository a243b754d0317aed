"""Exact replay of the one-job-at-a-time scheduling loop.

The service picks the single next job (fair ordering), marks it SUBMITTED at
``as_of + step`` microseconds, and repeats until nothing more can start.  Replaying
that loop with one Spark job per pick would take thousands of jobs, and a single
task looping over all organizations would gather everything in one place.  Instead:

1. A pick only changes its own organization's state (its in-motion count, its
   blocked packages and its user's last submission), so each organization's own
   sequence of picks is simulated independently, in parallel, one group per
   organization (``applyInPandas``).
2. The global order of those picks is then a sort, because every organization's
   sequence is increasing in the fair-ordering key:
   * users never submitted after ``as_of`` come first, by turn (a user's first pick,
     second pick, ...), and within a turn in the order of the users' first picks,
     which are ordered by (last_submitted, load, sent_at, id);
   * users whose last submission lies after the replayed steps follow, each with
     all of their picks at once, in the order of their first picks.

Only a bounded set of candidates is simulated: a user's first job per package (a
picked package blocks that user's other jobs on it), and at most ``free slots``
such jobs per user, since an organization makes at most ``free slots`` picks and
each of them blocks at most one candidate of any other user.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.functions.ranking import global_rank
from jobledger.functions.timeutil import as_utc, epoch_micros
from jobledger.operators.fairness import max_free_slots
from jobledger.session import cut_lineage

PICK_SCHEMA = T.StructType([
    T.StructField("organization_id", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("package_id", T.LongType()),
    T.StructField("local_step", T.IntegerType()),
    T.StructField("turn", T.IntegerType()),
    T.StructField("phase", T.IntegerType()),
    T.StructField("first_ls", T.LongType()),
    T.StructField("first_load", T.DoubleType()),
    T.StructField("first_sent", T.LongType()),
    T.StructField("first_id", T.StringType()),
])


def _simulate_organization(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pick jobs for one organization until its free slots are used or nothing fits."""
    free = int(pdf["free"].iloc[0])
    in_motion = int(pdf["in_motion"].iloc[0])
    slots = int(pdf["slots_allowed"].iloc[0])
    org = int(pdf["organization_id"].iloc[0])
    pdf = pdf.sort_values(["user_id", "sent_us", "id"])
    lists: dict[int, list] = {}
    user_ls: dict[int, int] = {}
    user_cls: dict[int, int] = {}
    for row in pdf.itertuples(index=False):
        pkg = None if pd.isna(row.package_id) else int(row.package_id)
        lists.setdefault(row.user_id, []).append((int(row.sent_us), row.id, pkg))
        user_ls[row.user_id] = int(row.ls_us)
        user_cls[row.user_id] = int(row.cls)
    pointer = {u: 0 for u in lists}
    heap = []
    for u, cands in lists.items():
        heapq.heappush(heap, ((user_cls[u], user_ls[u]), cands[0][0], cands[0][1], u))
    blocked: set = set()
    turns: dict[int, int] = {}
    firsts: dict[int, tuple] = {}
    out = []
    while heap and len(out) < free:
        key, _sent, _id, u = heapq.heappop(heap)
        sent, jid, pkg = lists[u][pointer[u]]
        pointer[u] += 1
        pkg_key = ("null",) if pkg is None else ("pkg", pkg)
        if pkg_key in blocked:
            if pointer[u] < len(lists[u]):
                nxt = lists[u][pointer[u]]
                heapq.heappush(heap, (key, nxt[0], nxt[1], u))
            continue
        blocked.add(pkg_key)
        step = len(out) + 1
        turns[u] = turns.get(u, 0) + 1
        if u not in firsts:
            load = (in_motion + step - 1) / slots
            firsts[u] = (0 if key[0] == 0 else 1, user_ls[u], load, sent, jid)
        phase, first_ls, first_load, first_sent, first_id = firsts[u]
        out.append((org, jid, u, pkg, step, turns[u], phase, first_ls, first_load, first_sent, first_id))
        if pointer[u] < len(lists[u]):
            nxt = lists[u][pointer[u]]
            heapq.heappush(heap, ((1, step), nxt[0], nxt[1], u))
    return pd.DataFrame(out, columns=[f.name for f in PICK_SCHEMA.fields])


def scheduler_replay(eligible: DataFrame, quotas: DataFrame, as_of) -> DataFrame:
    """The exact launch order of repeated single fair picks, one row per pick.

    ``eligible`` holds the waiting jobs that may start now (see ``eligible_jobs``).
    Raises when a user's last submission falls inside the replayed steps
    (``as_of`` < t <= ``as_of`` + number of possible picks), where the order of that
    user against replayed submissions would depend on the step number itself.
    """
    as_of_us = epoch_micros(as_utc(as_of))
    bound = max_free_slots(quotas)
    e = eligible.withColumn("free", F.col("slots_allowed") - F.col("in_motion"))
    per_pkg = e.groupBy("organization_id", "user_id", "package_id").agg(
        F.min(F.struct("sent_at", "id", "last_submitted", "in_motion", "slots_allowed", "free")).alias("c"))
    cand = per_pkg.select("organization_id", "user_id", "package_id", "c.*")
    w = Window.partitionBy("organization_id", "user_id").orderBy("sent_at", "id")
    cand = (cand.withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") <= F.lit(max(bound, 1))).where(F.col("_n") <= F.col("free")))
    ls_us = F.unix_micros("last_submitted")
    cand = cand.select("organization_id", "user_id", "package_id", "id",
                       F.unix_micros("sent_at").alias("sent_us"), ls_us.alias("ls_us"),
                       F.when(ls_us <= F.lit(as_of_us), 0).otherwise(2).alias("cls"),
                       "in_motion", "slots_allowed", "free")
    cand = cut_lineage(cand)
    # One pass for both numbers: the picks possible at most, and the earliest last
    # submission after as_of; the replay is undefined if the latter is within reach.
    stats = (cand.groupBy("organization_id")
             .agg(F.max("free").alias("free"),
                  F.min(F.when(F.col("ls_us") > F.lit(as_of_us), F.col("ls_us"))).alias("future"))
             .agg(F.sum("free").alias("total_free"), F.min("future").alias("next_future")).first())
    if stats["next_future"] is not None and stats["next_future"] <= as_of_us + int(stats["total_free"] or 0):
        raise ValueError("a last submission falls inside the replayed steps; the replay order is undefined")
    picks = cand.groupBy("organization_id").applyInPandas(_simulate_organization, PICK_SCHEMA)
    keyed = picks.select(
        "*",
        F.col("phase").alias("_k1"),
        F.when(F.col("phase") == 0, F.col("turn")).otherwise(F.lit(0)).alias("_k2"),
        F.when(F.col("phase") == 1, F.col("turn")).otherwise(F.lit(0)).alias("_k3"))
    ranked = global_rank(keyed, ["_k1", "_k2", "first_ls", "first_load", "first_sent", "first_id", "_k3"], "step")
    return ranked.select(F.col("step").cast("int").alias("step"), "job_id", "organization_id", "user_id",
                         "package_id")
