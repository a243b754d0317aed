"""The ledger rebuilt from what lies outside it: stored manifests, launch attempts and task messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.functions.ids import derived_uuid, manifest_address, task_struct
from jobledger.functions.ranking import global_rank
from jobledger.functions.states import TERMINAL, is_in
from jobledger.operators.events import decode_task_events
from jobledger.operators.launch import launch_outcomes
from jobledger.operators.manifests import decode_manifests
from jobledger.operators.views import current_state
from jobledger.session import cut_lineage


def rebuild_ledger(stored: DataFrame, attempts: DataFrame, raw: DataFrame, max_attempts: int = 2) -> dict[str, DataFrame]:
    """``jobs``, ``payloads`` and ``job_state``, and what had to be set aside.

    A job is known by its newest readable manifest: one JSON object with all its fields, filed under its own
    job.  Its states are its launch outcome and its task messages; repeated ones count once, by their first
    arrival.  ``unreadable_manifests`` and ``unknown_events`` hold the rest.  Payloads get new ids.
    """
    read = decode_manifests(stored.dropDuplicates()).withColumn("id", F.lower("m.importId"))
    readable = F.coalesce(F.col("address") == manifest_address(F.col("id")), F.lit(False))
    newest = read.where(readable).groupBy("id").agg(F.max(F.struct("stored_at", "manifest", "m")).alias("n"))
    content = F.col("n.m.content")
    known = global_rank(newest.select(
        "id", F.col("n.m.type").alias("kind"), F.col("n.m.organizationId").try_cast("bigint").alias("organization_id"), content.alias("payload"),
        *[F.get_json_object(content, f"$.{field}").try_cast("bigint").alias(name) for field, name in (("userId", "user_id"), ("packageId", "package_id"))],
        F.col("n.stored_at").alias("created_at")), ["id"], "payload_id")

    told = launch_outcomes(attempts, max_attempts).select("job_id", "state", "sent_at", F.col("sent_at").alias("created_at"), "task_arn", "cluster_arn").union(
        decode_task_events(raw).where("error is null").select("job_id", "state", "sent_at", "received_at", "task_arn", "cluster_arn"))
    # Messages are decoded once for all the tables that need them.
    events = cut_lineage(told.groupBy("job_id", "state", "sent_at").agg(
        F.min("created_at").alias("created_at"), F.max(task_struct(F.col("task_arn"), F.col("cluster_arn"))).alias("task_id")))
    ids = known.select(F.col("id").alias("job_id"))
    log = events.join(ids, "job_id", "left_semi")
    seen = log.groupBy("job_id").agg(
        F.bool_or(is_in(F.col("state"), TERMINAL)).alias("completed"), F.max(F.when(F.col("state") == "SUBMITTED", F.col("sent_at"))).alias("submitted_at"),
        F.max(F.when(F.col("task_id").isNotNull(), F.struct("sent_at", "created_at", "task_id"))).getField("task_id").alias("task_id"),
        F.max("created_at").alias("updated_at"))
    jobs = known.join(seen, known["id"] == seen["job_id"], "left").select(
        "id", "payload_id", "organization_id", "user_id", F.coalesce("completed", F.lit(False)).alias("completed"), "task_id", "submitted_at",
        "created_at", F.coalesce("updated_at", "created_at").alias("updated_at"))
    return {
        "jobs": jobs,
        "payloads": known.select(F.col("payload_id").alias("id"), "kind", "payload", "package_id", "created_at", F.col("created_at").alias("updated_at")),
        # The state leads the id, so that of two states told at once the alphabetically last one is current.
        "job_state": log.select(F.concat_ws("-", "state", derived_uuid(F.col("job_id"), F.col("state"), F.unix_micros("sent_at").cast("string"))).alias("id"),
                                "job_id", "state", "sent_at", "created_at"),
        "unreadable_manifests": read.where(~readable).select(*stored.columns),
        "unknown_events": events.join(ids, "job_id", "left_anti"),
    }


def recovery_report(jobs: DataFrame, payloads: DataFrame, states: DataFrame) -> DataFrame:
    """Per rebuilt job: what its manifest says, its current state and the number of its state rows."""
    p = payloads.select(F.col("id").alias("payload_id"), "kind", "package_id", F.get_json_object("payload", "$.datasetId").try_cast("bigint").alias("dataset_id"))
    now = current_state(states).select("job_id", "state", F.col("sent_at").alias("state_sent_at"))
    rows = states.groupBy("job_id").agg(F.count(F.lit(1)).alias("state_rows"))
    return jobs.withColumnRenamed("id", "job_id").join(p, "payload_id").join(now, "job_id", "left").join(rows, "job_id", "left").select(
        "job_id", "organization_id", "kind", "user_id", "dataset_id", "package_id", F.coalesce("state_rows", F.lit(0)).alias("state_rows"),
        "state", "state_sent_at", "completed")
