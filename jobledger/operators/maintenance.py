"""Whole-ledger maintenance: derived columns refilled from history, and one refresh from all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.states import FINAL_FOR_BACKFILL, TERMINAL, is_in
from jobledger.operators import events as EV
from jobledger.operators.launch import launch_outcomes
from jobledger.operators.updates import (JOB_COLUMNS, PAYLOAD_COLUMNS, STATE_COLUMNS, apply_events, cancel_deleted_uploads,
                                         complete_uploads, ingest_jobs, state_row, upsert_quotas)
from jobledger.operators.views import current_state
from jobledger.session import cut_lineage


def backfill(ledger: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ledger's ``jobs``, ``payloads`` and ``organization_quota`` with their derived columns recomputed.

    ``completed`` becomes true where the current state is final or CANCELLED, and is never reset.
    ``package_id`` becomes the payload's ``packageId`` where that is a whole number.  A quota's ``submitted_at``
    becomes the latest SUBMITTED event of the organization's jobs, where there is one.
    """
    jobs, states = ledger["jobs"], ledger["job_state"]
    final = current_state(states).where(is_in(F.col("state"), FINAL_FOR_BACKFILL)).select(F.col("job_id").alias("_final"))
    submitted = states.where("state = 'SUBMITTED'").groupBy(F.col("job_id").alias("id")).agg(F.max("sent_at").alias("at")).join(
        jobs.select("id", "organization_id"), "id").groupBy("organization_id").agg(F.max("at").alias("_at"))
    package = F.get_json_object("payload", "$.packageId")
    whole = F.when(package.rlike(r"\A[+-]?[0-9]+\z"), package.try_cast("bigint"))
    return {
        "jobs": jobs.join(final, jobs["id"] == final["_final"], "left").withColumn(
            "completed", F.col("completed") | F.col("_final").isNotNull()).select(*JOB_COLUMNS),
        "payloads": ledger["payloads"].withColumn("package_id", F.coalesce(whole, "package_id")).select(*PAYLOAD_COLUMNS),
        "organization_quota": ledger["organization_quota"].join(submitted, "organization_id", "left").select(
            "organization_id", "slots_allowed", F.coalesce("_at", "submitted_at").alias("submitted_at")),
    }


def changed_values(old: DataFrame, new: DataFrame, key: str, column: str) -> DataFrame:
    """``key`` and the new ``column`` of rows where it differs, nulls being equal to each other."""
    before = old.select(F.col(key).alias("_key"), F.col(column).alias("_old"))
    return new.join(before, F.col(key) == F.col("_key")).where(~F.col(column).eqNullSafe(F.col("_old"))).select(key, column)


def backfill_report(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """One row per table row that ``backfill`` changed: ``target``, ``row_id`` and the new value in its own column."""
    types = {"completed": "boolean", "package_id": "bigint", "submitted_at": "timestamp"}
    parts = []
    for table, key, column in (("jobs", "id", "completed"), ("payloads", "id", "package_id"),
                               ("organization_quota", "organization_id", "submitted_at")):
        values = [(F.col(c) if c == column else F.lit(None).cast(kind)).alias(c) for c, kind in types.items()]
        parts.append(changed_values(old[table], new[table], key, column).select(
            F.lit(table).alias("target"), F.col(key).cast("string").alias("row_id"), *values))
    return parts[0].union(parts[1]).union(parts[2])


def refresh(ledger: dict[str, DataFrame], feeds: dict[str, DataFrame], as_of, max_attempts: int = 2) -> dict[str, DataFrame]:
    """Apply one batch of every feed to the ledger, each step on what the earlier ones left.

    ``feeds`` has ``job_requests``, ``launch_attempts``, ``raw_events``, ``packages``, ``upload_results`` and
    ``quota_changes``.  In this order: new jobs, launch outcomes, task messages, cancellations for deleted
    packages, upload reports, cancellations of uploads whose package was deleted, quota settings.  Returns the new ``jobs``,
    ``payloads`` and ``organization_quota``, the ``added`` state rows with the number of their ``step``, and the
    ``rejected_requests`` and ``rejected_events`` with their reasons.
    """
    intake = ingest_jobs(ledger, feeds["job_requests"], as_of)
    now = dict(ledger, jobs=cut_lineage(intake["jobs"]), payloads=cut_lineage(intake["payloads"]))
    added = None

    def append(rows: DataFrame, step: int) -> DataFrame:
        """Add state rows that the log lacks, the earliest-created of equal ones."""
        nonlocal added
        event = ["job_id", "state", "sent_at"]
        first = rows.groupBy(*event).agg(F.min("created_at").alias("created_at"))
        # Cut to the rows' jobs first: the log is long.
        log = now["job_state"].join(first.select("job_id").distinct(), "job_id", "left_semi").select(*event)
        new = cut_lineage(first.join(log, event, "left_anti").select(
            *state_row(F.col("job_id"), F.col("state"), F.col("sent_at"), F.col("created_at")), F.lit(step).alias("step")))
        added = new if added is None else added.union(new)
        now["job_state"] = ledger["job_state"].select(*STATE_COLUMNS).union(added.select(*STATE_COLUMNS))
        return new

    def apply(events: DataFrame, step: int) -> None:
        applied = apply_events(now, events, as_of, cut_lineage)
        jobs, quotas = cut_lineage(applied["jobs"]), cut_lineage(applied["organization_quota"])
        append(applied["new_states"], step)
        now.update(jobs=jobs, organization_quota=quotas)

    append(intake["new_states"], 1)
    known = now["jobs"].select(F.col("id").alias("job_id"))
    outcomes = launch_outcomes(feeds["launch_attempts"], max_attempts).join(known, "job_id", "left_semi")
    apply(outcomes.withColumn("received_at", F.col("sent_at")), 2)
    classified = cut_lineage(EV.classify_task_events(feeds["raw_events"], now["jobs"]))
    accepted = EV.accepted_events(classified)
    apply(accepted, 3)
    updates = EV.package_updates(EV.resolve_payloads(accepted, now["payloads"]))
    append(EV.cancel_missing_packages(updates, feeds["packages"]), 4)
    uploads = complete_uploads(now, feeds["upload_results"], as_of)
    now["jobs"] = cut_lineage(uploads["jobs"])
    completed = append(uploads["new_states"], 5)
    append(cancel_deleted_uploads(now, completed, feeds["packages"]), 6)
    requests = feeds["job_requests"].join(intake["report"].where("outcome = 'error'").select("seq"), "seq", "left_semi")
    return {"jobs": now["jobs"].select(*JOB_COLUMNS), "payloads": now["payloads"], "added": added,
            "organization_quota": upsert_quotas(now["organization_quota"], feeds["quota_changes"]),
            "rejected_requests": requests.withColumn("error", F.lit("job id is not a UUID")),
            "rejected_events": EV.event_rejects(classified)}


def refresh_report(old_jobs: DataFrame, log: DataFrame, new: dict[str, DataFrame]) -> DataFrame:
    """One row per job after ``refresh``: whether it is new, its added state rows, current state and completed flag."""
    rows = log.select(*STATE_COLUMNS, F.lit(0).alias("step")).union(new["added"])
    per_job = rows.groupBy(F.col("job_id").alias("id")).agg(
        F.count_if(F.col("step") > 0).alias("new_states"), F.max(F.struct("sent_at", "created_at", "step", "id", "state")).alias("now"),
        F.bool_or((F.col("step") > 0) & is_in(F.col("state"), TERMINAL)).alias("ended"))
    before = old_jobs.select(F.col("id").alias("_before"))
    return new["jobs"].join(per_job, "id", "left").join(before, F.col("id") == F.col("_before"), "left").select(
        "id", "organization_id", "payload_id", F.col("_before").isNull().alias("is_new"), F.coalesce("new_states", F.lit(0)).alias("new_states"),
        "now.state", F.col("now.sent_at").alias("state_sent_at"), (F.col("completed") | F.coalesce("ended", F.lit(False))).alias("completed"))


def stamp_launches(quotas: DataFrame, jobs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Quotas with ``submitted_at`` moved on to the latest recorded launch, and the number of ``launches``."""
    own = jobs.select(F.col("id").alias("job_id"), "organization_id")
    stamps = outcomes.where("state = 'SUBMITTED'").join(own, "job_id").groupBy("organization_id").agg(
        F.max("sent_at").alias("_at"), F.count(F.lit(1)).alias("launches"))
    return quotas.join(stamps, "organization_id", "left").select(
        "organization_id", "slots_allowed", F.greatest("submitted_at", "_at").alias("submitted_at"), F.coalesce("launches", F.lit(0)).alias("launches"))
