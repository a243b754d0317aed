"""Task status messages: decoding, matching to jobs and payloads, and their outputs.

A message flows through decode -> resolve -> payload lookup.  A row that fails a
step is not dropped: it carries a non-null ``error`` and lands in the dead-letter
table, so the other rows continue.  Per-message lookups of the job and payload are
single joins per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.functions.exprs import one_json_object, with_evaluated_once
from jobledger.functions.ids import DEFAULT_BUCKET, canonical_uuid, is_uuid, manifest_uri, normalize_task_id
from jobledger.functions.payloads import channels_is_list, parse
from jobledger.functions.ranking import rank_within
from jobledger.functions.skew import left_join_evenly
from jobledger.functions.states import pushed_package_state
from jobledger.functions.timeutil import plus_micros
from jobledger.operators.manifests import attach_payloads

_NAME_VALUE = T.ArrayType(T.StructType([T.StructField("name", T.StringType()),
                                        T.StructField("value", T.StringType())]))

# The parts of a task state-change message the monitor reads.  Every leaf is text,
# so a mistyped value is kept as written and validated explicitly.
TASK_EVENT_SCHEMA = T.StructType([T.StructField("detail", T.StructType([
    T.StructField("taskArn", T.StringType()),
    T.StructField("clusterArn", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("containers", T.ArrayType(T.StructType([
        T.StructField("lastStatus", T.StringType()),
        T.StructField("exitCode", T.StringType()),
    ]))),
    T.StructField("overrides", T.StructType([
        T.StructField("containerOverrides", T.ArrayType(T.StructType([
            T.StructField("environment", _NAME_VALUE)]))),
    ])),
]))])

# ISO-8601 date-time with a required offset; seconds and fraction optional.
ISO_OFFSET_TIME = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"

# A number equal to zero, however it is written.
ZERO = r"\A[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?\z"

DECODED_COLUMNS = ("message_id", "received_at", "job_id", "state", "task_arn", "cluster_arn", "sent_at",
                   "manifest_uri", "error")
RESOLVED_COLUMNS = ("message_id", "received_at", "job_id", "state", "sent_at", "organization_id", "user_id",
                    "payload_id", "task_arn", "cluster_arn", "manifest_uri", "error")


def last_value_named(env: Column, name: str) -> Column:
    """Value of the last variable called ``name`` in a name/value list (last one wins)."""
    return F.try_element_at(F.filter(env, lambda x: x.getField("name") == F.lit(name)), F.lit(-1)).getField("value")


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, message in checks:
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr


def decode_task_events(raw: DataFrame, keep_body: bool = False) -> DataFrame:
    """Decode raw messages into state events; malformed ones get an ``error``.

    The state comes from the first container: PENDING or RUNNING as reported,
    otherwise exit code 0 means SUCCEEDED and anything else (or no container) FAILED.
    Variables come from the first container override; the last duplicate wins.
    """
    # Parse each body once; everything below only reads fields of the result.
    parsed = with_evaluated_once(raw.select("message_id", "received_at", "body"),
                                 one_json_object(F.col("body"), TASK_EVENT_SCHEMA).getField("detail"), "_d")
    d = F.col("_d")
    env = F.get(d.getField("overrides").getField("containerOverrides"), 0).getField("environment")
    first = F.get(d.getField("containers"), 0)
    status = first.getField("lastStatus")
    exit_zero = F.coalesce(first.getField("exitCode").rlike(ZERO), F.lit(False))
    staged = parsed.select(
        "message_id", "received_at", *(["body"] if keep_body else []),
        d.getField("taskArn").alias("_task"),
        d.getField("clusterArn").alias("_cluster"),
        d.getField("updatedAt").alias("_updated"),
        F.try_to_timestamp(d.getField("updatedAt"), F.lit(ISO_OFFSET_TIME)).alias("_sent"),
        last_value_named(env, "IMPORT_ID").alias("_import"),
        last_value_named(env, "PARAMS_FILE").alias("_params"),
        F.when(status.isin("PENDING", "RUNNING"), status)
         .when(exit_zero, F.lit("SUCCEEDED")).otherwise(F.lit("FAILED")).alias("_state"),
        d.isNull().alias("_nodetail"),
    )
    decoded_params = F.try_url_decode(F.col("_params"))
    error = _first_error([
        (F.col("_nodetail"), "undecodable body"),
        (F.col("_task").isNull(), "missing taskArn"),
        (F.col("_cluster").isNull(), "missing clusterArn"),
        (F.col("_updated").isNull(), "missing updatedAt"),
        (F.col("_sent").isNull(), "updatedAt is not an ISO date-time with offset"),
        (F.col("_import").isNull(), "missing IMPORT_ID"),
        (~is_uuid(F.col("_import")), "IMPORT_ID is not a UUID"),
        (F.col("_params").isNull(), "missing PARAMS_FILE"),
        (decoded_params.isNull(), "PARAMS_FILE has a bad escape"),
    ])
    ok = error.isNull()
    return staged.select(
        "message_id", "received_at", *(["body"] if keep_body else []),
        F.when(ok, canonical_uuid(F.col("_import"))).alias("job_id"),
        F.when(ok, F.col("_state")).alias("state"),
        F.when(ok, F.col("_task")).alias("task_arn"),
        F.when(ok, F.col("_cluster")).alias("cluster_arn"),
        F.when(ok, F.col("_sent")).alias("sent_at"),
        F.when(ok, decoded_params).alias("manifest_uri"),
        error.alias("error"),
    )


def classify_task_events(raw: DataFrame, jobs: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Decode and resolve every message in one pass, tagging each with its ``stage``."""
    return match_task_events(decode_task_events(raw, keep_body=True), jobs, bucket)


def match_task_events(dec: DataFrame, jobs: DataFrame, bucket: str = DEFAULT_BUCKET, persisted: bool = False) -> DataFrame:
    """Decoded messages (with or without their bodies), matched to ``jobs`` and tagged with their ``stage``.

    ``stage`` is ``accepted``, ``decode`` (undecodable) or ``resolve`` (unknown job).
    Accepted rows carry the job's organization, user and payload id; the job's stored
    task id wins over the message's, and the manifest address is rebuilt from the
    bucket and job id.  When ``dec`` is ``persisted``, the messages of a busy job are spread over several tasks.
    """
    j = jobs.select(F.col("id").alias("_jid"), "organization_id", "user_id", "payload_id",
                    normalize_task_id(F.col("task_id")).alias("_stored"))
    if persisted:
        out = left_join_evenly(dec, "job_id", j, "_jid", ["message_id", "received_at"])
    else:
        out = dec.join(j, dec["job_id"] == j["_jid"], "left")
    decode_failed = F.col("error").isNotNull()
    unknown = ~decode_failed & F.col("_jid").isNull()
    accepted = ~decode_failed & ~unknown

    def keep(c: Column) -> Column:
        return F.when(accepted, c)

    return out.select(
        "message_id", "received_at", *(["body"] if "body" in dec.columns else []),
        F.when(decode_failed, F.lit("decode")).when(unknown, F.lit("resolve"))
         .otherwise(F.lit("accepted")).alias("stage"),
        F.when(~decode_failed, F.col("job_id")).alias("job_id"),
        F.when(~decode_failed, F.col("state")).alias("state"),
        F.when(~decode_failed, F.col("sent_at")).alias("sent_at"),
        keep(F.col("organization_id")).alias("organization_id"),
        keep(F.col("user_id")).alias("user_id"),
        keep(F.col("payload_id")).alias("payload_id"),
        keep(F.coalesce(F.col("_stored.task_arn"), F.col("task_arn"))).alias("task_arn"),
        keep(F.coalesce(F.col("_stored.cluster_arn"), F.col("cluster_arn"))).alias("cluster_arn"),
        keep(manifest_uri(F.col("job_id"), bucket)).alias("manifest_uri"),
        F.when(decode_failed, F.col("error"))
         .when(unknown, F.lit("unknown job")).alias("error"),
    )


def resolve_events(classified: DataFrame) -> DataFrame:
    """Decoded events matched to the ledger; unknown jobs keep an ``error``."""
    return classified.where(F.col("stage") != "decode").select(*RESOLVED_COLUMNS)


def accepted_events(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("stage") == "accepted").select(*RESOLVED_COLUMNS)


def event_rejects(classified: DataFrame) -> DataFrame:
    """Dead-letter rows: the raw message, the failing stage and the reason."""
    return classified.where(F.col("stage") != "accepted").select("message_id", "received_at", "body", "stage",
                                                                 "error")


def resolve_payloads(accepted: DataFrame, payloads: DataFrame, stored_manifests: DataFrame | None = None) -> DataFrame:
    """Accepted events with their payload, by payload id or else from the stored manifest.

    A payload id that matches no payload is an error; no other source is tried.  An event
    without a payload id takes the content of its job's newest manifest, when manifests are given.
    Only the payloads of these events are parsed.
    """
    out = attach_payloads(accepted, payloads, stored_manifests)
    out = with_evaluated_once(out, parse(F.col("payload")), "_j")
    return out.select(
        "message_id", "received_at", "job_id", "state", "sent_at", "organization_id", "payload_id",
        "kind", "payload", "package_id", F.col("_j.datasetId").alias("dataset_id"),
        F.when(channels_is_list(F.col("payload"), F.col("_j")), True).otherwise(False).alias("is_append"),
        F.col("_j.packageId").alias("json_package_id"),
        F.col("payload_error").alias("error"),
    )


def package_updates(with_payload: DataFrame) -> DataFrame:
    """Outbox of package-state pushes: one per event, appends and package-less payloads skipped."""
    ok = with_payload.where(F.col("error").isNull() & ~F.col("is_append") & F.col("json_package_id").isNotNull())
    return ok.select("message_id", "received_at", "job_id", "organization_id", "dataset_id",
                     F.col("json_package_id").alias("package_id"), "sent_at",
                     pushed_package_state(F.col("state")).alias("package_state"))


def cancel_missing_packages(updates: DataFrame, packages: DataFrame) -> DataFrame:
    """CANCELLED state rows for updates whose package no longer exists.

    Each row has its update's event time and arrives one microsecond after the
    triggering message, so the cancellation wins a tie with it.
    """
    known = packages.select("organization_id", "package_id")
    gone = updates.join(known, ["organization_id", "package_id"], "left_anti")
    return gone.select("job_id", "organization_id", "package_id", F.lit("CANCELLED").alias("state"), "sent_at",
                       plus_micros(F.col("received_at"), 1).alias("created_at"))


def package_latest_push(updates: DataFrame) -> DataFrame:
    """Newest pushed state per package, as an outbox consumer keeps it."""
    best = updates.groupBy("organization_id", "package_id").agg(
        F.max(F.struct("sent_at", "message_id", "job_id", "dataset_id", "package_state")).alias("b"),
        F.count(F.lit(1)).alias("updates"))
    return best.select("organization_id", "package_id", "b.dataset_id", "b.job_id", "b.sent_at",
                       "b.package_state", "updates")


def package_state_changes(updates: DataFrame) -> DataFrame:
    """Per package, every change of pushed state in event order, as an outbox consumer sees it.

    Updates are ordered by (sent_at, message_id, job_id) within a package; a row is a
    change when its state differs from the previous update's (the first update of a
    package is a change from nothing).  The previous update is found by joining each
    row to the row ranked one before it, with ranks from a global sort, so a package
    with a large share of the updates is never sorted in one task.
    """
    keys = ["organization_id", "package_id"]
    u = updates.select(*keys, "sent_at", "message_id", "job_id", "package_state")
    ranked = rank_within(u, keys, ["sent_at", "message_id", "job_id", "package_state"], "_n")
    prev = ranked.select(*[F.col(k).alias(f"_p_{k}") for k in keys], (F.col("_n") + 1).alias("_p_n"),
                         F.col("package_state").alias("previous_state"))
    cond = [ranked[k].eqNullSafe(prev[f"_p_{k}"]) for k in keys] + [ranked["_n"] == prev["_p_n"]]
    joined = ranked.join(prev, cond, "left")
    changed = joined.where(~F.col("package_state").eqNullSafe(F.col("previous_state")))
    return changed.select(*keys, F.col("_n").alias("update_no"), "sent_at", "job_id", "previous_state",
                          "package_state")


def redelivery_audit(raw: DataFrame) -> DataFrame:
    """Messages delivered more than once, with their delivery span."""
    agg = raw.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("received_at").alias("distinct_times"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return agg.where(F.col("deliveries") > 1)
