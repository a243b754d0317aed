"""Status-message jobs: decoding, resolution, dead letters and their ledger effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import events as EV
from jobledger.operators.updates import apply_events as apply_events_op
from jobledger.plans.profile import AS_OF, BUCKET
from jobledger.functions.ids import derived_uuid
from jobledger.sources.ledger import read_ledger, read_raw_events, read_table, table_path
from jobledger.session import cut_lineage
from jobledger.sources.writer import write_tables


def _classified(spark: SparkSession, base: str, bucket: str = BUCKET) -> DataFrame:
    return EV.classify_task_events(read_raw_events(spark, base), read_table(spark, base, "jobs"), bucket)


def decode_task_events(spark: SparkSession, base: str) -> DataFrame:
    """Every raw message decoded into a state event, or rejected with a reason."""
    return EV.decode_task_events(read_raw_events(spark, base))


def resolve_events(spark: SparkSession, base: str) -> DataFrame:
    """Decoded events matched to their ledger job; unknown jobs become errors."""
    return EV.resolve_events(_classified(spark, base))


def event_rejects(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Dead-letter table of messages that cannot be decoded or matched to a job.

    With ``write`` the dead letters and the accepted events are both written to a
    new run folder (the messages are decoded once for both), and the written
    dead letters are returned.
    """
    if not write:
        return EV.event_rejects(_classified(spark, base))
    decoded = EV.decode_task_events(read_raw_events(spark, base), keep_body=True).persist()
    try:
        classified = EV.match_task_events(decoded, read_table(spark, base, "jobs"), persisted=True)
        folder = write_tables(spark, "event_rejects", {"rejects": EV.event_rejects(classified),
                                                       "accepted": EV.accepted_events(classified)})
    finally:
        decoded.unpersist()
    return spark.read.parquet(table_path(folder, "rejects"))


def _with_payload(spark: SparkSession, base: str) -> DataFrame:
    return EV.resolve_payloads(EV.accepted_events(_classified(spark, base)), read_table(spark, base, "payloads"))


def resolve_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Accepted events with their payload, by payload id only."""
    return _with_payload(spark, base).select(
        "message_id", "received_at", "job_id", "state", "sent_at", "organization_id", "payload_id",
        "kind", "payload", "package_id", "dataset_id", "error")


def package_updates(spark: SparkSession, base: str) -> DataFrame:
    """Outbox of package-state pushes, appends skipped."""
    return EV.package_updates(_with_payload(spark, base)).drop("received_at")


def cancel_missing_packages(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """CANCELLED rows for updates that target a package that no longer exists.

    With ``write`` the rows are appended to the state log: written, with derived
    ids, as a new part of ``job_state`` in a run folder.
    """
    updates = EV.package_updates(_with_payload(spark, base))
    cancels = EV.cancel_missing_packages(updates, read_table(spark, base, "packages"))
    if not write:
        return cancels
    folder = write_tables(spark, "cancel_missing_packages", {"cancels": cancels})
    written = spark.read.parquet(table_path(folder, "cancels"))
    rows = written.select(derived_uuid(F.col("job_id"), F.col("state"), F.col("sent_at")).alias("id"),
                          "job_id", "state", "sent_at", "created_at")
    rows.write.parquet(table_path(folder, "job_state_append"))
    return written


def package_latest_push(spark: SparkSession, base: str) -> DataFrame:
    """Newest pushed package state per package."""
    return EV.package_latest_push(EV.package_updates(_with_payload(spark, base)))


def package_state_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change of pushed package state, per package in event order."""
    return EV.package_state_changes(EV.package_updates(_with_payload(spark, base)))


def redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Messages the queue delivered more than once."""
    return EV.redelivery_audit(read_table(spark, base, "raw_events"))


def apply_events(spark: SparkSession, base: str, as_of=AS_OF, write: bool = True) -> DataFrame:
    """Accepted events appended to the state log; one summary row per touched job.

    With ``write`` the new state rows, the updated jobs and the stamped quota table
    are written to a new run folder.
    """
    ledger = read_ledger(spark, base, validate=False)
    accepted = EV.accepted_events(EV.classify_task_events(read_raw_events(spark, base), ledger["jobs"]))
    if write:
        # Four outputs read the accepted events: decode and resolve them once.
        accepted = cut_lineage(accepted)
    out = apply_events_op(ledger, accepted, as_of)
    if write:
        write_tables(spark, "apply_events", {"job_state_append": out["new_states"], "jobs": out["jobs"],
                                             "organization_quota": out["organization_quota"]})
    return out["summary"]


DECODE_CTE = r"""
d0 AS (SELECT message_id, received_at, body,
              CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.detail') END AS det
       FROM raw_events),
d1 AS (SELECT *,
         json_extract_string(det, '$.taskArn') AS task,
         json_extract_string(det, '$.clusterArn') AS cluster,
         json_extract_string(det, '$.updatedAt') AS upd,
         json_transform(json_extract(det, '$.overrides.containerOverrides[0].environment'),
                        '[{"name":"VARCHAR","value":"VARCHAR"}]') AS env,
         json_extract_string(det, '$.containers[0].lastStatus') AS status,
         TRY_CAST(json_extract_string(det, '$.containers[0].exitCode') AS DOUBLE) AS exit_code
       FROM d0),
d2 AS (SELECT *,
         list_filter(env, lambda x: x.name = 'IMPORT_ID')[-1].value AS import_id,
         list_filter(env, lambda x: x.name = 'PARAMS_FILE')[-1].value AS params,
         CASE WHEN regexp_full_match(upd, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})')
              THEN TRY_CAST(regexp_replace(regexp_replace(upd, 'Z$', '+00:00'), '(\.\d{6})\d+', '\1')
                            AS TIMESTAMPTZ) END AS sent
       FROM d1),
d3 AS (SELECT *,
         CASE WHEN det IS NULL OR json_type(det) <> 'OBJECT' THEN 'undecodable body'
              WHEN task IS NULL THEN 'missing taskArn'
              WHEN cluster IS NULL THEN 'missing clusterArn'
              WHEN upd IS NULL THEN 'missing updatedAt'
              WHEN sent IS NULL THEN 'updatedAt is not an ISO date-time with offset'
              WHEN import_id IS NULL THEN 'missing IMPORT_ID'
              WHEN NOT regexp_full_match(import_id,
                   '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                   THEN 'IMPORT_ID is not a UUID'
              WHEN params IS NULL THEN 'missing PARAMS_FILE'
              WHEN regexp_matches(params, '%([^0-9a-fA-F]|.[^0-9a-fA-F]|.?$)') THEN 'PARAMS_FILE has a bad escape'
         END AS error
       FROM d2),
dec AS (SELECT message_id, received_at, body,
          CASE WHEN error IS NULL THEN lower(import_id) END AS job_id,
          CASE WHEN error IS NOT NULL THEN NULL
               WHEN status IN ('PENDING', 'RUNNING') THEN status
               WHEN exit_code = 0 THEN 'SUCCEEDED' ELSE 'FAILED' END AS state,
          CASE WHEN error IS NULL THEN task END AS task_arn,
          CASE WHEN error IS NULL THEN cluster END AS cluster_arn,
          CASE WHEN error IS NULL THEN sent END AS sent_at,
          CASE WHEN error IS NULL THEN url_decode(replace(params, '+', ' ')) END AS manifest_uri,
          error
        FROM d3)
"""

DECODE_TASK_EVENTS_SQL = "WITH " + DECODE_CTE + """
SELECT message_id, received_at, job_id, state, task_arn, cluster_arn, sent_at, manifest_uri, error FROM dec
"""

RESOLVE_CTE = DECODE_CTE + """,
res AS (
  SELECT d.message_id, d.received_at, d.body, d.job_id, d.state, d.sent_at,
         j.organization_id, j.user_id, j.payload_id,
         CASE WHEN j.id IS NULL THEN NULL
              WHEN j.task_id.task_arn IS NOT NULL AND j.task_id.cluster_arn IS NOT NULL THEN j.task_id.task_arn
              ELSE d.task_arn END AS task_arn,
         CASE WHEN j.id IS NULL THEN NULL
              WHEN j.task_id.task_arn IS NOT NULL AND j.task_id.cluster_arn IS NOT NULL THEN j.task_id.cluster_arn
              ELSE d.cluster_arn END AS cluster_arn,
         CASE WHEN j.id IS NOT NULL THEN 's3://ledger-etl-store/jobs/' || d.job_id || '/manifest.json' END
           AS manifest_uri,
         CASE WHEN j.id IS NULL THEN 'unknown job' END AS error
  FROM dec d LEFT JOIN jobs j ON j.id = d.job_id
  WHERE d.error IS NULL)
"""

RESOLVE_EVENTS_SQL = "WITH " + RESOLVE_CTE + """
SELECT message_id, received_at, job_id, state, sent_at, organization_id, user_id, payload_id, task_arn,
       cluster_arn, manifest_uri, error FROM res
"""

EVENT_REJECTS_SQL = "WITH " + RESOLVE_CTE + """
SELECT message_id, received_at, body, 'decode' AS stage, error FROM dec WHERE error IS NOT NULL
UNION ALL
SELECT message_id, received_at, body, 'resolve' AS stage, error FROM res WHERE error IS NOT NULL
"""

PAYLOAD_CTE = RESOLVE_CTE + """,
rp AS (
  SELECT r.message_id, r.received_at, r.job_id, r.state, r.sent_at, r.organization_id, r.payload_id,
         p.kind, p.payload, p.package_id, TRY_CAST(json_extract(p.payload, '$.datasetId') AS BIGINT) AS dataset_id,
         coalesce(json_type(p.payload, '$.channels') = 'ARRAY', false) AS is_append,
         TRY_CAST(json_extract(p.payload, '$.packageId') AS BIGINT) AS json_package_id,
         CASE WHEN r.payload_id IS NOT NULL AND p.id IS NULL THEN 'unknown payload' END AS error
  FROM res r LEFT JOIN payloads p ON p.id = r.payload_id
  WHERE r.error IS NULL),
pu AS (
  SELECT message_id, received_at, job_id, organization_id, dataset_id, json_package_id AS package_id, sent_at,
    CASE WHEN state = 'UPLOADING' THEN 'UNAVAILABLE'
         WHEN state IN ('AVAILABLE','SUBMITTED','SENT','PENDING','RUNNING') THEN 'PROCESSING'
         WHEN state = 'NOT_PROCESSING' THEN 'UPLOADED'
         WHEN state = 'SUCCEEDED' THEN 'READY'
         WHEN state IN ('FAILED','LOST') THEN 'PROCESSING_FAILED'
         WHEN state = 'CANCELLED' THEN 'DELETING' END AS package_state
  FROM rp WHERE error IS NULL AND NOT is_append AND json_package_id IS NOT NULL)
"""

RESOLVE_PAYLOADS_SQL = "WITH " + PAYLOAD_CTE + """
SELECT message_id, received_at, job_id, state, sent_at, organization_id, payload_id, kind, payload, package_id,
       dataset_id, error FROM rp
"""

PACKAGE_UPDATES_SQL = "WITH " + PAYLOAD_CTE + """
SELECT message_id, job_id, organization_id, dataset_id, package_id, sent_at, package_state FROM pu
"""

CANCEL_MISSING_PACKAGES_SQL = "WITH " + PAYLOAD_CTE + """
SELECT job_id, organization_id, package_id, 'CANCELLED' AS state, sent_at,
       received_at + INTERVAL 1 MICROSECOND AS created_at
FROM pu WHERE NOT EXISTS (SELECT 1 FROM packages k WHERE k.organization_id = pu.organization_id
                                                     AND k.package_id = pu.package_id)
"""

PACKAGE_LATEST_PUSH_SQL = "WITH " + PAYLOAD_CTE + """
SELECT organization_id, package_id, dataset_id, job_id, sent_at, package_state, updates FROM (
  SELECT *, count(*) OVER (PARTITION BY organization_id, package_id) AS updates,
         row_number() OVER (PARTITION BY organization_id, package_id
                            ORDER BY sent_at DESC, message_id DESC, job_id DESC) AS rn FROM pu) WHERE rn = 1
"""

PACKAGE_STATE_CHANGES_SQL = "WITH " + PAYLOAD_CTE + """,
ordered AS (
  SELECT organization_id, package_id, sent_at, job_id, package_state,
         row_number() OVER (PARTITION BY organization_id, package_id
                            ORDER BY sent_at, message_id, job_id, package_state) AS update_no,
         lag(package_state) OVER (PARTITION BY organization_id, package_id
                                  ORDER BY sent_at, message_id, job_id, package_state) AS previous_state
  FROM pu)
SELECT organization_id, package_id, update_no, sent_at, job_id, previous_state, package_state FROM ordered
WHERE previous_state IS DISTINCT FROM package_state
"""

REDELIVERY_AUDIT_SQL = """
SELECT message_id, count(*) AS deliveries, count(DISTINCT received_at) AS distinct_times,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM raw_events GROUP BY message_id HAVING count(*) > 1
"""

APPLY_EVENTS_SQL = "WITH " + RESOLVE_CTE + """,
acc AS (SELECT * FROM res WHERE error IS NULL),
trip AS (
  SELECT job_id, state, sent_at, min(received_at) AS created_at,
         arg_min(task_arn, (received_at, message_id)) AS task_arn,
         arg_min(cluster_arn, (received_at, message_id)) AS cluster_arn
  FROM acc GROUP BY 1, 2, 3),
fresh AS (SELECT * FROM trip t WHERE NOT EXISTS (
  SELECT 1 FROM job_state s WHERE s.job_id = t.job_id AND s.state = t.state AND s.sent_at = t.sent_at)),
lastrow AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id
                                     ORDER BY sent_at DESC, created_at DESC, state DESC) AS rn FROM fresh) WHERE rn = 1)
SELECT f.job_id, count(*) AS new_states,
       bool_or(j.completed) OR bool_or(f.state IN ('NOT_PROCESSING','SUCCEEDED','FAILED','LOST')) AS completed,
       any_value(l.task_arn) AS task_arn, any_value(l.cluster_arn) AS cluster_arn
FROM fresh f JOIN jobs j ON j.id = f.job_id JOIN lastrow l ON l.job_id = f.job_id
GROUP BY f.job_id
"""
