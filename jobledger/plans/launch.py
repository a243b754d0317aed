"""Launch jobs: manifests, container specs, launch outcomes and one dispatch round."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import fairness as FA
from jobledger.operators import launch as LA
from jobledger.operators import views as V
from jobledger.plans.profile import AS_OF, BUCKET, ENVIRONMENT, MAX_LAUNCH_ATTEMPTS
from jobledger.plans.scheduling import FAIR_SHARE_CTE
from jobledger.plans.views import CURRENT_STATE_CTE
from jobledger.session import run_folder
from jobledger.sources.ledger import read_ledger, read_table
from jobledger.sources.manifests import write_manifests
from jobledger.sources.writer import write_tables


def launch_outcomes(spark: SparkSession, base: str, max_attempts: int = MAX_LAUNCH_ATTEMPTS) -> DataFrame:
    """At most one state event per job from the launch attempt log."""
    return LA.launch_outcomes(read_table(spark, base, "launch_attempts"), max_attempts)


def _recorded(spark, base, as_of, max_attempts):
    ledger = read_ledger(spark, base, validate=False)
    outcomes = LA.launch_outcomes(read_table(spark, base, "launch_attempts"), max_attempts)
    return LA.record_launches(ledger["jobs"], ledger["job_state"], outcomes, as_of)


def launch_recording(spark: SparkSession, base: str, as_of=AS_OF,
                     max_attempts: int = MAX_LAUNCH_ATTEMPTS, write: bool = True) -> DataFrame:
    """Launch outcomes applied to the ledger: one row per updated job.

    With ``write`` the new state rows and the updated jobs table are written to a
    new run folder under the checkpoint root.
    """
    rec = _recorded(spark, base, as_of, max_attempts)
    if write:
        write_tables(spark, "launch_recording", {"new_states": rec["new_states"], "jobs": rec["ledger_jobs"]})
    return rec["jobs"]


def _manifests_for_state(spark, base, state, route, bucket):
    ledger = read_ledger(spark, base, validate=False)
    view = V.job_view(ledger["jobs"], ledger["job_state"]).where(F.col("state") == state)
    return LA.build_manifests(view.select("id", "organization_id", "payload_id"), ledger["payloads"], route, bucket)


def build_launch_manifests(spark: SparkSession, base: str, bucket: str = BUCKET) -> DataFrame:
    """Launch manifest and address of every job whose current state is SUBMITTED."""
    return _manifests_for_state(spark, base, "SUBMITTED", "launch", bucket)


def build_upload_manifests(spark: SparkSession, base: str, bucket: str = BUCKET) -> DataFrame:
    """Upload manifest and address of every job waiting in UPLOADING."""
    return _manifests_for_state(spark, base, "UPLOADING", "upload", bucket)


def _selected(spark, base):
    ledger = read_ledger(spark, base, validate=False)
    jobs, states, payloads, quotas = (ledger["jobs"], ledger["job_state"], ledger["payloads"],
                                      ledger["organization_quota"])
    sel = FA.fair_share(FA.eligible_jobs(jobs, states, payloads, quotas))
    j = jobs.select(F.col("id").alias("_jid"), "payload_id")
    return sel.join(j, sel["id"] == j["_jid"], "inner").drop("_jid"), payloads


def launch_specs(spark: SparkSession, base: str, bucket: str = BUCKET, environment: str = ENVIRONMENT) -> DataFrame:
    """Container environment of each job the fair selection picks."""
    sel, _ = _selected(spark, base)
    return LA.launch_specs(sel, bucket, environment)


def dispatch_round(spark: SparkSession, base: str, bucket: str = BUCKET, environment: str = ENVIRONMENT) -> DataFrame:
    """One scheduling round: the fair selection with each job's manifest and launch spec.

    Rows carry the launch-order key (turn, last_submitted, load, sent_at, id); a job
    whose payload cannot be launched keeps its row with a null manifest and an error.
    """
    sel, payloads = _selected(spark, base)
    with_man = LA.build_manifests(sel, payloads, "launch", bucket, keep=True)
    specs = LA.launch_specs(with_man, bucket, environment, keep=True)
    return specs.select("job_id", "organization_id", "user_id", "package_id", "turn", "slot", "last_submitted",
                        "load", "sent_at", "uri", "manifest", "error", "variables")


def manifest_export(spark: SparkSession, base: str, bucket: str = BUCKET) -> DataFrame:
    """Build one manifest per job and store them as JSON lines; returns the stored rows."""
    ledger = read_ledger(spark, base, validate=False)
    manifests = LA.export_manifests(ledger["jobs"], ledger["payloads"], bucket)
    folder = run_folder(spark, "manifest_export")
    manifests.write.mode("errorifexists").parquet(os.path.join(folder, "rows.parquet"))
    stored = spark.read.parquet(os.path.join(folder, "rows.parquet"))
    write_manifests(stored, os.path.join(folder, "manifests"))
    return stored


LAUNCH_OUTCOMES_CTE = """
la AS (SELECT DISTINCT * FROM launch_attempts),
acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY attempt) AS rn FROM la
                       WHERE outcome = 'accepted') WHERE rn = 1),
me AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY attempt) AS rn FROM la
                      WHERE outcome = 'manifest_error') WHERE rn = 1),
rj AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY attempt) AS rn FROM la
                      WHERE outcome = 'rejected') WHERE rn = 2),
cand AS (SELECT 0 AS prio, * FROM acc UNION ALL SELECT 1, * FROM me UNION ALL SELECT 2, * FROM rj),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY prio) AS r2 FROM cand) WHERE r2 = 1),
lo AS (SELECT job_id,
         CASE WHEN prio = 0 AND task_arn IS NOT NULL AND cluster_arn IS NOT NULL THEN 'SUBMITTED' ELSE 'FAILED' END
           AS state,
         CASE WHEN prio = 0 AND task_arn IS NOT NULL AND cluster_arn IS NOT NULL THEN task_arn END AS task_arn,
         CASE WHEN prio = 0 AND task_arn IS NOT NULL AND cluster_arn IS NOT NULL THEN cluster_arn END AS cluster_arn,
         sent_at, attempt
       FROM best)
"""

LAUNCH_OUTCOMES_SQL = "WITH " + LAUNCH_OUTCOMES_CTE + "SELECT * FROM lo"

LAUNCH_RECORDING_SQL = "WITH " + LAUNCH_OUTCOMES_CTE + """
SELECT j.id, lo.state AS new_state,
       CASE WHEN lo.state = 'SUBMITTED' THEN {'task_arn': lo.task_arn, 'cluster_arn': lo.cluster_arn}
            WHEN j.task_id.task_arn IS NULL OR j.task_id.cluster_arn IS NULL THEN NULL
            ELSE j.task_id END AS task_id,
       j.completed OR lo.state = 'FAILED' AS completed,
       TIMESTAMPTZ '2024-03-29 00:00:00+00' AS updated_at
FROM lo JOIN jobs j ON j.id = lo.job_id
"""


def _manifest_sql(state: str, kinds: str, route: str) -> str:
    return "WITH " + CURRENT_STATE_CTE + f"""
SELECT j.id AS job_id, p.kind, 's3://ledger-etl-store/jobs/' || j.id || '/manifest.json' AS uri,
       CASE WHEN p.kind IN ({kinds}) THEN
         '{{"type":' || to_json(p.kind) || ',"importId":' || to_json(j.id) || ',"organizationId":'
         || j.organization_id || ',"content":' || p.payload || '}}' END AS manifest,
       CASE WHEN p.id IS NULL THEN 'no payload'
            WHEN p.kind NOT IN ({kinds}) THEN 'payload kind not accepted on route {route}: ' || p.kind END AS error
FROM jobs j JOIN cur c ON c.job_id = j.id LEFT JOIN payloads p ON p.id = j.payload_id
WHERE c.state = '{state}'
"""


BUILD_LAUNCH_MANIFESTS_SQL = _manifest_sql("SUBMITTED", "'workflow', 'export', 'append'", "launch")
BUILD_UPLOAD_MANIFESTS_SQL = _manifest_sql("UPLOADING", "'upload'", "upload")

LAUNCH_SPECS_SQL = "WITH " + FAIR_SHARE_CTE + """
SELECT fs.id AS job_id, j.payload_id,
  [{'name': 'IMPORT_ID', 'value': fs.id},
   {'name': 'PAYLOAD_ID', 'value': CAST(j.payload_id AS VARCHAR)},
   {'name': 'WORKING_DIR', 'value': 's3://ledger-etl-store/jobs/' || fs.id || '/scratch'},
   {'name': 'PARAMS_FILE', 'value': 's3://ledger-etl-store/jobs/' || fs.id || '/manifest.json'},
   {'name': 'MANIFEST_KEY', 'value': 'jobs/' || fs.id || '/manifest.json'},
   {'name': 'ENVIRONMENT', 'value': 'prod-east'}] AS variables
FROM fs JOIN jobs j ON j.id = fs.id
"""

MANIFEST_EXPORT_SQL = """
SELECT j.id AS job_id, 'jobs/' || j.id || '/manifest.json' AS address,
       's3://ledger-etl-store/jobs/' || j.id || '/manifest.json' AS uri,
       '{"type":' || to_json(p.kind) || ',"importId":' || to_json(j.id) || ',"organizationId":'
         || j.organization_id || ',"content":' || p.payload || '}' AS manifest
FROM jobs j JOIN payloads p ON p.id = j.payload_id
"""
