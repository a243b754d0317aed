"""Views of the ledger: current states, the job view, histories and per-job rollups.

The current state of a job is the state row with the greatest (sent_at, created_at,
id).  It is computed as ``max`` of a struct in a grouped aggregation rather than as a
``row_number`` window: the aggregation combines rows map-side before the shuffle, so
a job that owns a large share of the log (redelivery storms) costs one partial row
per map task instead of one oversized sort in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.ids import normalize_task_id
from jobledger.functions.states import FINAL_FOR_BACKFILL, TERMINAL, is_in, latest_key, state_flags
from jobledger.functions.timeutil import NEVER_SUBMITTED, ts_lit


def state_rollup(states: DataFrame, submitted: bool = False, ever_terminal: bool = False) -> DataFrame:
    """One pass over the state log: per job the current state row and optional extras.

    Columns: ``job_id``, ``state``, ``state_sent_at``, ``state_created_at``,
    ``state_id``, ``last_arrival`` (the latest created_at of any row), and when asked
    ``submitted_event`` (greatest sent_at of a SUBMITTED row) and ``ever_terminal``.
    """
    aggs = [F.max(latest_key("sent_at", "created_at", "id", "state")).alias("cur"),
            F.max("created_at").alias("last_arrival")]
    if submitted:
        aggs.append(F.max(F.when(F.col("state") == "SUBMITTED", F.col("sent_at"))).alias("submitted_event"))
    if ever_terminal:
        aggs.append(F.bool_or(is_in(F.col("state"), TERMINAL)).alias("ever_terminal"))
    out = states.groupBy("job_id").agg(*aggs)
    extra = [c for c in ("submitted_event", "ever_terminal") if c in out.columns]
    return out.select(
        "job_id",
        F.col("cur.state").alias("state"),
        F.col("cur.sent_at").alias("state_sent_at"),
        F.col("cur.created_at").alias("state_created_at"),
        F.col("cur.id").alias("state_id"),
        "last_arrival",
        *extra,
    )


def current_state(states: DataFrame) -> DataFrame:
    """Each job's current state, by event time whatever the arrival order."""
    return state_rollup(states).select(
        "job_id", "state", F.col("state_sent_at").alias("sent_at"),
        F.col("state_created_at").alias("created_at"), "state_id")


def states_of(states: DataFrame, jobs: DataFrame) -> DataFrame:
    """The state rows of the given jobs only (a semi-join on job id).

    Used when ``jobs`` is a small selection (one organization, one package, one
    micro-batch): the log is cut down before it is aggregated or joined.
    """
    ids = jobs.select(F.col("id").alias("_sel")).distinct()
    return states.join(ids, states["job_id"] == F.col("_sel"), "left_semi")


def job_view(jobs: DataFrame, states: DataFrame, ever_terminal: bool = False, selective: bool = False) -> DataFrame:
    """One row per job that has state rows, with its current state.

    ``submitted_at`` is the latest SUBMITTED event of the job, falling back to the
    stored column, which the service itself never fills in.  The task id reads as
    null when either of its parts is missing.  With ``selective`` (``jobs`` is a
    filtered subset) the state log is first cut to those jobs.
    """
    if selective:
        states = states_of(states, jobs)
    roll = state_rollup(states, submitted=True, ever_terminal=ever_terminal)
    extra = ["ever_terminal"] if ever_terminal else []
    return (jobs.join(roll, jobs["id"] == roll["job_id"], "inner")
            .select("id", "payload_id", "organization_id", "user_id", "completed",
                    normalize_task_id(F.col("task_id")).alias("task_id"),
                    "state", "state_sent_at",
                    F.coalesce("submitted_event", jobs["submitted_at"]).alias("submitted_at"),
                    jobs["created_at"], jobs["updated_at"], "state_id", "last_arrival", *extra))


def public_columns(view: DataFrame) -> DataFrame:
    """The columns a job listing exposes."""
    return view.select("id", "organization_id", "user_id", "payload_id", "state", "created_at", "updated_at")


def look_up_jobs(jobs: DataFrame, states: DataFrame, ids: DataFrame) -> DataFrame:
    """The listing of the jobs named in ``ids`` (column ``id``); unknown and null ids give no row.

    Jobs and state log are cut to the ids first, so the work follows the number of
    ids asked for and not the age of the ledger.
    """
    wanted = jobs.join(ids.select("id").distinct(), "id", "left_semi")
    return public_columns(job_view(wanted, states, selective=True))


def find_jobs(view: DataFrame, ids: Iterable[str] | DataFrame | None = None,
              organization_id: int | None = None, states: Iterable[str] | None = None,
              open_only: bool = False) -> DataFrame:
    """Select jobs by id, organization, current state or open flag.

    ``ids`` may be a DataFrame with an ``id`` column, which is applied as a semi-join
    instead of shipping a list through the driver.
    """
    out = view
    if organization_id is not None:
        out = out.where(F.col("organization_id") == F.lit(organization_id))
    if open_only:
        out = out.where(~F.col("completed"))
    if states is not None:
        out = out.where(F.col("state").isin(*list(states)))
    if isinstance(ids, DataFrame):
        out = out.join(ids.select("id").distinct(), "id", "left_semi")
    elif ids is not None:
        out = out.where(F.col("id").isin(*list(ids)))
    return public_columns(out)


def job_history(jobs: DataFrame, states: DataFrame, open_only: bool = False) -> DataFrame:
    """Every state row of every known job, with the job's attributes."""
    j = jobs.where(~F.col("completed")) if open_only else jobs
    j = j.select(F.col("id").alias("jid"), "organization_id", "user_id", "payload_id", "completed")
    out = states.join(j, states["job_id"] == j["jid"], "inner")
    cols = [F.col("id").alias("state_id"), "job_id", "state", "sent_at",
            F.col("created_at").alias("state_created_at"), "organization_id", "user_id", "payload_id"]
    if not open_only:
        cols.append("completed")
    return out.select(*cols)


def jobs_with_payload(view: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each job with its current state and its stored payload."""
    p = payloads.select(F.col("id").alias("pid"), "kind", "payload", "package_id")
    return (view.join(p, view["payload_id"] == p["pid"], "inner")
            .select("id", "organization_id", "state", "payload_id", "kind", "payload", "package_id"))


def classify_states(states: DataFrame) -> DataFrame:
    """Each state row with every state flag and both package-state mappings."""
    return states.select(F.col("id").alias("state_id"), "state", *state_flags(F.col("state")))


def completion_ever(states: DataFrame) -> DataFrame:
    """Live completion rule: a terminal state was recorded at some point."""
    return states.groupBy("job_id").agg(F.bool_or(is_in(F.col("state"), TERMINAL)).alias("completed"))


def completion_current(states: DataFrame) -> DataFrame:
    """Backfill completion rule: the current state is terminal or CANCELLED."""
    return current_state(states).select("job_id", is_in(F.col("state"), FINAL_FOR_BACKFILL).alias("completed"))


def state_counts(states: DataFrame) -> DataFrame:
    """How many rows each job recorded for each state (the retry count)."""
    return states.groupBy("job_id", "state").agg(F.count(F.lit(1)).alias("n"))


def submission_times(jobs: DataFrame, states: DataFrame) -> DataFrame:
    """Per job: the latest SUBMITTED event, else the stored submitted_at, else 1900-01-01.

    Every job appears, with or without state rows.
    """
    sub = (states.where(F.col("state") == "SUBMITTED")
           .groupBy("job_id").agg(F.max("sent_at").alias("submitted_event")))
    j = jobs.select("id", "organization_id", "user_id", "submitted_at")
    return (j.join(sub, j["id"] == sub["job_id"], "left")
            .select("id", "organization_id", "user_id",
                    F.coalesce("submitted_event", "submitted_at", ts_lit(NEVER_SUBMITTED)).alias("submission")))


def last_submitted(jobs: DataFrame, states: DataFrame, by_user: bool = False) -> DataFrame:
    """Latest submission per organization, or per organization and user.

    Never-submitted groups get 1900-01-01 so that they sort first in fair ordering.
    Jobs with no user give no per-user row.
    """
    subs = submission_times(jobs, states)
    keys = ["organization_id"]
    if by_user:
        keys.append("user_id")
        subs = subs.where(F.col("user_id").isNotNull())
    return subs.groupBy(*keys).agg(F.max("submission").alias("last_submitted"))


def org_load(view: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per organization with a quota: running jobs, whether any job waits, and slots."""
    load = view.groupBy("organization_id").agg(
        F.count_if(F.col("state") == "RUNNING").alias("running"),
        F.bool_or(F.col("state") == "AVAILABLE").alias("has_available"))
    q = quotas.select("organization_id", "slots_allowed")
    return (q.join(load, "organization_id", "left")
            .select("organization_id",
                    F.coalesce("running", F.lit(0)).cast("bigint").alias("running"),
                    F.coalesce("has_available", F.lit(False)).alias("has_available"),
                    "slots_allowed"))


def org_state_summary(view: DataFrame) -> DataFrame:
    """Jobs per organization, current state and stored completed flag."""
    return view.groupBy("organization_id", "state", "completed").agg(
        F.count(F.lit(1)).alias("jobs"), F.min("created_at").alias("oldest_created_at"))


def completion_drift(jobs: DataFrame, states: DataFrame) -> DataFrame:
    """Jobs whose stored completed flag disagrees with the live or the backfill rule."""
    view = job_view(jobs, states, ever_terminal=True)
    current = is_in(F.col("state"), FINAL_FOR_BACKFILL)
    out = view.select("id", "organization_id", F.col("completed").alias("stored"),
                      F.col("ever_terminal").alias("ever"), current.alias("current"), "state")
    return out.where((F.col("stored") != F.col("ever")) | (F.col("stored") != F.col("current")))
