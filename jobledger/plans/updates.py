"""Ledger update jobs: job intake, upload completion and quota settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import updates as UP
from jobledger.plans.profile import AS_OF
from jobledger.plans.views import CURRENT_STATE_CTE
from jobledger.sources.ledger import read_ledger, read_table
from jobledger.sources.writer import write_tables


def job_intake(spark: SparkSession, base: str, as_of=AS_OF, write: bool = True) -> DataFrame:
    """Create jobs from the request batch; one outcome row per request.

    With ``write`` the payloads, jobs and state rows to append are written to a new run
    folder under the checkpoint root.
    """
    ledger = read_ledger(spark, base, validate=False)
    out = UP.ingest_jobs(ledger, read_table(spark, base, "job_requests"), as_of)
    if write:
        write_tables(spark, "job_intake", {k: out[k] for k in ("new_payloads", "new_jobs", "new_states")})
    return out["report"]


def upload_completion(spark: SparkSession, base: str, as_of=AS_OF, write: bool = True) -> DataFrame:
    """Apply upload completion reports; one classified row per counted report.

    With ``write`` the state rows to append and the updated jobs table are written to a
    new run folder under the checkpoint root.
    """
    ledger = read_ledger(spark, base, validate=False)
    out = UP.complete_uploads(ledger, read_table(spark, base, "upload_results"), as_of)
    if write:
        write_tables(spark, "upload_completion", {"new_states": out["new_states"], "jobs": out["jobs"]})
    return out["report"]


def upload_cancellations(spark: SparkSession, base: str, as_of=AS_OF, write: bool = True) -> DataFrame:
    """Jobs to cancel because their upload completed for a package that was deleted meanwhile.

    Each row names the report and the state that the cancellation replaces.  With ``write`` the rows to
    append to the state log are written to a new run folder.
    """
    ledger = read_ledger(spark, base, validate=False)
    uploads = UP.complete_uploads(ledger, read_table(spark, base, "upload_results"), as_of)
    gone = UP.cancel_deleted_uploads(ledger, uploads["new_states"], read_table(spark, base, "packages"))
    if write:
        rows = gone.select(*UP.state_row(*(F.col(c) for c in ("job_id", "state", "sent_at", "created_at"))))
        write_tables(spark, "upload_cancellations", {"new_states": rows})
    return gone.join(uploads["completed"].withColumnRenamed("new_state", "replaced_state"), "job_id").select(
        "seq", "job_id", "organization_id", "package_id", "replaced_state", "state", "sent_at", "created_at")


def quota_upsert(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """The quota table after applying the ordered quota settings."""
    new = UP.upsert_quotas(read_table(spark, base, "organization_quota"), read_table(spark, base, "quota_changes"))
    if write:
        folder = write_tables(spark, "quota_upsert", {"organization_quota": new})
        return read_table(spark, folder, "organization_quota")
    return new


JOB_INTAKE_SQL = r"""
WITH r AS (SELECT *, CASE WHEN regexp_full_match(job_id,
                    '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                    THEN lower(job_id) END AS canon FROM job_requests),
f AS (SELECT canon, min(seq) AS first_seq FROM r WHERE canon IS NOT NULL GROUP BY canon),
o AS (SELECT r.seq, coalesce(r.canon, r.job_id) AS job_id, r.kind,
        CASE WHEN r.canon IS NULL THEN 'error'
             WHEN r.canon IN (SELECT id FROM jobs) OR r.seq <> f.first_seq THEN 'existing'
             ELSE 'created' END AS outcome
      FROM r LEFT JOIN f ON f.canon = r.canon)
SELECT seq, job_id, outcome,
       CASE WHEN outcome = 'created' THEN CASE WHEN kind = 'upload' THEN 'UPLOADING' ELSE 'AVAILABLE' END END
         AS initial_state
FROM o
"""

UPLOAD_COMPLETION_SQL = "WITH " + CURRENT_STATE_CTE + r""",
f AS (SELECT job_id, min(seq) AS seq FROM upload_results GROUP BY job_id),
r AS (SELECT u.seq, u.job_id, u.is_success,
             regexp_full_match(u.job_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
               AS valid
      FROM upload_results u JOIN f ON f.job_id = u.job_id AND f.seq = u.seq),
x AS (SELECT r.*, j.id AS jid, c.state, p.kind,
        CASE WHEN NOT r.valid THEN 'invalid'
             WHEN j.id IS NULL THEN 'not_found'
             WHEN c.state = 'UPLOADING' AND p.kind = 'upload' THEN 'completed'
             WHEN c.state = 'UPLOADING' THEN 'invalid'
             WHEN c.state IN ('NOT_PROCESSING', 'SUCCEEDED', 'FAILED', 'LOST') THEN 'ignored'
             ELSE 'invalid' END AS outcome
      FROM r LEFT JOIN jobs j ON r.valid AND j.id = lower(r.job_id)
      LEFT JOIN cur c ON c.job_id = j.id LEFT JOIN payloads p ON p.id = j.payload_id)
SELECT seq, job_id, outcome,
       CASE WHEN outcome = 'completed' THEN CASE WHEN is_success THEN 'NOT_PROCESSING' ELSE 'FAILED' END END
         AS new_state,
       CASE WHEN outcome = 'completed' THEN CASE WHEN is_success THEN 'UPLOADED' ELSE 'UPLOAD_FAILED' END END
         AS package_state
FROM x
"""

UPLOAD_CANCELLATIONS_SQL = "WITH done AS (" + UPLOAD_COMPLETION_SQL + r"""),
one AS (SELECT lower(job_id) AS id, min(seq) AS seq, arg_min(new_state, seq) AS new_state FROM done
        WHERE outcome = 'completed' GROUP BY 1)
SELECT d.seq, j.id AS job_id, j.organization_id, CAST(p.payload ->> '$.packageId' AS BIGINT) AS package_id, d.new_state AS replaced_state,
       'CANCELLED' AS state, TIMESTAMPTZ '2024-03-29 00:00:00+00' AS sent_at,
       TIMESTAMPTZ '2024-03-29 00:00:00.000001+00' AS created_at
FROM one d JOIN jobs j ON j.id = d.id JOIN payloads p ON p.id = j.payload_id
WHERE (p.payload ->> '$.packageId') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM packages k WHERE k.organization_id = j.organization_id
                  AND k.package_id = CAST(p.payload ->> '$.packageId' AS BIGINT))
"""

QUOTA_UPSERT_SQL = """
WITH last AS (SELECT organization_id, arg_max(slots_allowed, seq) AS slots FROM quota_changes GROUP BY 1)
SELECT coalesce(q.organization_id, l.organization_id) AS organization_id,
       coalesce(l.slots, q.slots_allowed) AS slots_allowed, q.submitted_at
FROM organization_quota q FULL OUTER JOIN last l ON l.organization_id = q.organization_id
"""
