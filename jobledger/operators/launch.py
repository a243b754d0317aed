"""Launch preparation and launch results: manifests, container specs and outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.ids import DEFAULT_BUCKET, derived_uuid, manifest_address, manifest_uri, scratch_uri, task_struct
from jobledger.functions.payloads import LAUNCH_KINDS, UPLOAD_KINDS
from jobledger.functions.timeutil import ts_lit

ROUTE_KINDS = {"launch": LAUNCH_KINDS, "upload": UPLOAD_KINDS}


def manifest_text(kind: Column, job_id: Column, organization_id: Column, payload: Column) -> Column:
    """The manifest JSON: type, importId, organizationId and the payload as ``content``.

    The stored payload text is embedded as is, so the manifest's content is exactly
    the stored JSON.
    """
    head = F.to_json(F.struct(kind.alias("type"), job_id.alias("importId"),
                              organization_id.alias("organizationId")))
    return F.concat(F.regexp_replace(head, r"\}$", ""), F.lit(',"content":'), payload, F.lit("}"))


def build_manifests(jobs: DataFrame, payloads: DataFrame, route: str = "launch",
                    bucket: str = DEFAULT_BUCKET, keep: bool = False) -> DataFrame:
    """Manifest and address for each job in ``jobs`` (``id``, ``organization_id``, ``payload_id``).

    Route ``launch`` accepts workflow, export and append payloads; route ``upload``
    only uploads.  Another kind, or no payload, gives a null manifest and an error.
    With ``keep`` the columns of ``jobs`` are kept beside the manifest columns.
    """
    kinds = ROUTE_KINDS[route]
    p = payloads.select(F.col("id").alias("_pid"), "kind", "payload")
    out = jobs.join(p, jobs["payload_id"] == p["_pid"], "left")
    ok = F.col("kind").isin(*kinds)
    error = (F.when(F.col("_pid").isNull(), F.lit("no payload"))
             .when(~ok, F.concat(F.lit(f"payload kind not accepted on route {route}: "), F.col("kind"))))
    kept = [c for c in jobs.columns if c not in ("kind",)] if keep else []
    return out.select(
        *kept,
        F.col("id").alias("job_id"), "kind", manifest_uri(F.col("id"), bucket).alias("uri"),
        F.when(ok, manifest_text(F.col("kind"), F.col("id"), F.col("organization_id"), F.col("payload")))
         .alias("manifest"),
        error.alias("error"))


def export_manifests(jobs: DataFrame, payloads: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """One manifest per job with a payload, whatever its kind, with its storage address."""
    p = payloads.select(F.col("id").alias("_pid"), "kind", "payload")
    out = jobs.join(p, jobs["payload_id"] == p["_pid"], "inner")
    address = manifest_address(F.col("id"))
    return out.select(F.col("id").alias("job_id"), address.alias("address"),
                      F.concat(F.lit(f"s3://{bucket}/"), address).alias("uri"),
                      manifest_text(F.col("kind"), F.col("id"), F.col("organization_id"), F.col("payload"))
                      .alias("manifest"))


def launch_specs(selected: DataFrame, bucket: str = DEFAULT_BUCKET, environment: str = "prod-east",
                 keep: bool = False) -> DataFrame:
    """Container environment for each selected job (``id``, ``payload_id``).

    With ``keep`` the columns of ``selected`` are kept beside ``variables``.
    """
    jid = F.col("id")

    def var(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), value.alias("value"))

    variables = F.array(
        var("IMPORT_ID", jid),
        var("PAYLOAD_ID", F.col("payload_id").cast("string")),
        var("WORKING_DIR", scratch_uri(jid, bucket)),
        var("PARAMS_FILE", manifest_uri(jid, bucket)),
        var("MANIFEST_KEY", manifest_address(jid)),
        var("ENVIRONMENT", F.lit(environment)),
    )
    if keep:
        return selected.select("*", variables.alias("variables"))
    return selected.select(jid.alias("job_id"), "payload_id", variables.alias("variables"))


def launch_outcomes(attempts: DataFrame, max_attempts: int = 2) -> DataFrame:
    """At most one state event per job from its launch attempts.

    The lowest accepted attempt decides (SUBMITTED with its task, or FAILED when the
    task id is incomplete); else the lowest manifest error fails the job; else the
    ``max_attempts``-th rejection does; else there is no event yet.  Identical
    attempt rows count once.
    """
    a = attempts.dropDuplicates()
    decided = F.struct("attempt", "sent_at", "task_arn", "cluster_arn")
    accepted = (a.where(F.col("outcome") == "accepted")
                .select("job_id", F.lit(0).alias("prio"), decided.alias("d")))
    manifest_err = (a.where(F.col("outcome") == "manifest_error")
                    .select("job_id", F.lit(1).alias("prio"), decided.alias("d")))
    w = Window.partitionBy("job_id").orderBy("attempt")
    rejected = (a.where(F.col("outcome") == "rejected")
                .withColumn("_n", F.row_number().over(w))
                .where(F.col("_n") <= F.lit(max_attempts)).where(F.col("_n") == F.lit(max_attempts))
                .select("job_id", F.lit(2).alias("prio"), decided.alias("d")))
    cands = accepted.unionByName(manifest_err).unionByName(rejected)
    best = cands.groupBy("job_id").agg(F.min(F.struct("prio", "d")).alias("b"))
    task = task_struct(F.col("b.d.task_arn"), F.col("b.d.cluster_arn"))
    submitted = (F.col("b.prio") == 0) & task.isNotNull()
    return best.select(
        "job_id",
        F.when(submitted, F.lit("SUBMITTED")).otherwise(F.lit("FAILED")).alias("state"),
        F.when(submitted, F.col("b.d.task_arn")).alias("task_arn"),
        F.when(submitted, F.col("b.d.cluster_arn")).alias("cluster_arn"),
        F.col("b.d.sent_at").alias("sent_at"),
        F.col("b.d.attempt").alias("attempt"))


def record_launches(jobs: DataFrame, states: DataFrame, outcomes: DataFrame, as_of) -> dict[str, DataFrame]:
    """Apply launch outcomes to the ledger's jobs.

    Returns ``jobs`` (one row per job with an outcome: new state, task id, completed
    flag and update time), ``new_states`` (one state row per outcome at the deciding
    attempt's time, unless the log ``states`` has it already) and ``ledger_jobs`` (the whole jobs table after the update).
    """
    j = jobs.select("id", "organization_id", "completed", "task_id")
    o = outcomes.select(F.col("job_id").alias("id"), F.col("state").alias("new_state"),
                        "task_arn", "cluster_arn", "sent_at")
    hit = j.join(o, "id", "inner")
    new_task = F.when(F.col("new_state") == "SUBMITTED", task_struct(F.col("task_arn"), F.col("cluster_arn"))) \
        .otherwise(F.col("task_id"))
    changed = hit.select("id", "new_state", new_task.alias("task_id"),
                         (F.col("completed") | (F.col("new_state") == "FAILED")).alias("completed"),
                         ts_lit(as_of).alias("updated_at"), "sent_at")
    new_states = changed.select(derived_uuid(F.col("id"), F.col("new_state"), F.col("sent_at")).alias("id"),
                                F.col("id").alias("job_id"), F.col("new_state").alias("state"), "sent_at",
                                ts_lit(as_of).alias("created_at"))
    new_states = new_states.join(states.select("job_id", "state", "sent_at"), ["job_id", "state", "sent_at"],
                                 "left_anti").select("id", "job_id", "state", "sent_at", "created_at")
    upd = changed.select(F.col("id").alias("_id"), F.col("task_id").alias("_task"),
                         F.col("completed").alias("_completed"), F.col("updated_at").alias("_updated"))
    ledger_jobs = jobs.join(upd, jobs["id"] == upd["_id"], "left").select(
        "id", "payload_id", "organization_id", "user_id",
        F.coalesce("_completed", "completed").alias("completed"),
        F.when(F.col("_id").isNotNull(), F.col("_task")).otherwise(F.col("task_id")).alias("task_id"),
        "submitted_at", "created_at", F.coalesce("_updated", "updated_at").alias("updated_at"))
    return {"jobs": changed.drop("sent_at"), "new_states": new_states, "ledger_jobs": ledger_jobs}
