"""Jobs that read the ledger and report on jobs, states and organizations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.functions.ids import canonical_uuid
from jobledger.functions.states import IN_MOTION
from jobledger.operators import views as V
from jobledger.sources.ledger import read_ledger, read_table


def ledger_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed scan of the four ledger tables: every job with its task id normalized.

    All four tables are opened with their declared schemas; the run fails when the
    state log holds a state name outside the vocabulary.
    """
    return read_ledger(spark, base, validate=True)["jobs"]


LEDGER_SCAN_SQL = """
SELECT id, payload_id, organization_id, user_id, completed,
       CASE WHEN task_id.task_arn IS NULL OR task_id.cluster_arn IS NULL THEN NULL ELSE task_id END AS task_id,
       submitted_at, created_at, updated_at
FROM jobs
"""

# The current state row of each job: greatest (sent_at, created_at, id).
CURRENT_STATE_CTE = """
cur AS (
  SELECT job_id, state, sent_at, created_at, id AS state_id FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY sent_at DESC, created_at DESC, id DESC) AS rn
    FROM job_state) WHERE rn = 1)
"""


def current_state(spark: SparkSession, base: str) -> DataFrame:
    """Each job's current state from the state log."""
    return V.current_state(read_table(spark, base, "job_state"))


CURRENT_STATE_SQL = "WITH " + CURRENT_STATE_CTE + "SELECT * FROM cur"


def _view(spark: SparkSession, base: str, **kw) -> DataFrame:
    ledger = read_ledger(spark, base, validate=False)
    return V.job_view(ledger["jobs"], ledger["job_state"], **kw)


def job_view(spark: SparkSession, base: str) -> DataFrame:
    """One row per job with its current state and effective submission time."""
    return _view(spark, base).select(
        "id", "payload_id", "organization_id", "user_id", "completed", "task_id",
        "state", "state_sent_at", "submitted_at", "created_at", "updated_at")


JOB_VIEW_SQL = "WITH " + CURRENT_STATE_CTE + """,
sub AS (SELECT job_id, max(sent_at) AS s FROM job_state WHERE state = 'SUBMITTED' GROUP BY job_id)
SELECT j.id, j.payload_id, j.organization_id, j.user_id, j.completed,
       CASE WHEN j.task_id.task_arn IS NULL OR j.task_id.cluster_arn IS NULL THEN NULL ELSE j.task_id END AS task_id,
       c.state, c.sent_at AS state_sent_at, coalesce(sub.s, j.submitted_at) AS submitted_at,
       j.created_at, j.updated_at
FROM jobs j JOIN cur c ON c.job_id = j.id LEFT JOIN sub ON sub.job_id = j.id
"""


def job_history(spark: SparkSession, base: str) -> DataFrame:
    """Every recorded state of every job with the job's attributes."""
    return V.job_history(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"))


JOB_HISTORY_SQL = """
SELECT s.id AS state_id, s.job_id, s.state, s.sent_at, s.created_at AS state_created_at,
       j.organization_id, j.user_id, j.payload_id, j.completed
FROM job_state s JOIN jobs j ON j.id = s.job_id
"""


def open_job_history(spark: SparkSession, base: str) -> DataFrame:
    """The state history of jobs not marked completed."""
    return V.job_history(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"), open_only=True)


OPEN_JOB_HISTORY_SQL = """
SELECT s.id AS state_id, s.job_id, s.state, s.sent_at, s.created_at AS state_created_at,
       j.organization_id, j.user_id, j.payload_id
FROM job_state s JOIN jobs j ON j.id = s.job_id WHERE NOT j.completed
"""


def jobs_with_payload(spark: SparkSession, base: str) -> DataFrame:
    """Each job with its current state and payload."""
    return V.jobs_with_payload(_view(spark, base), read_table(spark, base, "payloads"))


JOBS_WITH_PAYLOAD_SQL = "WITH " + CURRENT_STATE_CTE + """
SELECT j.id, j.organization_id, c.state, j.payload_id, p.kind, p.payload, p.package_id
FROM jobs j JOIN cur c ON c.job_id = j.id JOIN payloads p ON p.id = j.payload_id
"""


def find_jobs_by_state(spark: SparkSession, base: str, states: tuple[str, ...] = IN_MOTION) -> DataFrame:
    """Jobs whose current state is in motion, with the public job columns."""
    return V.find_jobs(_view(spark, base), states=states)


FIND_JOBS_BY_STATE_SQL = "WITH " + CURRENT_STATE_CTE + """
SELECT j.id, j.organization_id, j.user_id, j.payload_id, c.state, j.created_at, j.updated_at
FROM jobs j JOIN cur c ON c.job_id = j.id
WHERE c.state IN ('SUBMITTED', 'SENT', 'PENDING', 'RUNNING')
"""


def org_open_jobs(spark: SparkSession, base: str, organization_id: int = 1) -> DataFrame:
    """One organization's jobs not marked completed, with their current state."""
    jobs = read_table(spark, base, "jobs").where(
        (F.col("organization_id") == organization_id) & ~F.col("completed"))
    view = V.job_view(jobs, read_table(spark, base, "job_state"), selective=True)
    return V.public_columns(view)


ORG_OPEN_JOBS_SQL = "WITH " + CURRENT_STATE_CTE + """
SELECT j.id, j.organization_id, j.user_id, j.payload_id, c.state, j.created_at, j.updated_at
FROM jobs j JOIN cur c ON c.job_id = j.id
WHERE j.organization_id = 1 AND NOT j.completed
"""


def reported_jobs(spark: SparkSession, base: str) -> DataFrame:
    """The jobs that upload reports name, looked up by id, as they stand before the reports."""
    ids = read_table(spark, base, "upload_results").select(canonical_uuid(F.col("job_id")).alias("id"))
    return V.look_up_jobs(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"), ids)


def job_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Every id text that upload reports name: whether it is a job's, and that job as it stands."""
    asked = read_table(spark, base, "upload_results").select(F.col("job_id").alias("requested_id")).distinct()
    asked = asked.withColumn("_id", canonical_uuid(F.col("requested_id")))
    found = V.look_up_jobs(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"), asked.select(F.col("_id").alias("id")))
    outcome = F.when(F.col("_id").isNull(), "invalid").when(F.col("id").isNull(), "not_found").otherwise("found")
    return asked.join(found, F.col("_id") == F.col("id"), "left").select("requested_id", outcome.alias("outcome"), *found.columns)


JOB_LOOKUP_SQL = "WITH " + CURRENT_STATE_CTE + r""",
r AS (SELECT DISTINCT job_id AS requested_id, regexp_full_match(job_id,
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') AS valid FROM upload_results),
f AS (SELECT j.*, c.state FROM jobs j JOIN cur c ON c.job_id = j.id)
SELECT requested_id, CASE WHEN NOT valid THEN 'invalid' WHEN f.id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
       f.id, organization_id, user_id, payload_id, state, created_at, updated_at
FROM r LEFT JOIN f ON valid AND f.id = lower(requested_id)
"""

REPORTED_JOBS_SQL = "WITH " + CURRENT_STATE_CTE + r"""
SELECT j.id, j.organization_id, j.user_id, j.payload_id, c.state, j.created_at, j.updated_at
FROM jobs j JOIN cur c ON c.job_id = j.id
WHERE j.id IN (SELECT lower(job_id) FROM upload_results WHERE regexp_full_match(job_id,
               '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
"""


def classify_states(spark: SparkSession, base: str) -> DataFrame:
    """Every state flag and both package-state mappings on each state row."""
    return V.classify_states(read_table(spark, base, "job_state"))


CLASSIFY_STATES_SQL = """
SELECT id AS state_id, state,
  state = 'UPLOADING' AS retryable,
  state IN ('SUBMITTED','SENT','PENDING','RUNNING') AS in_motion,
  state IN ('NOT_PROCESSING','SUCCEEDED','FAILED','LOST') AS terminal,
  state IN ('SENT','PENDING','RUNNING') AS needs_task_id,
  state IN ('NOT_PROCESSING','SUCCEEDED') AS success,
  state IN ('NOT_PROCESSING','SUCCEEDED','FAILED') AS notify,
  CASE WHEN state = 'UPLOADING' THEN 'UNAVAILABLE'
       WHEN state IN ('AVAILABLE','SUBMITTED','SENT','PENDING','RUNNING') THEN 'PROCESSING'
       WHEN state = 'NOT_PROCESSING' THEN 'UPLOADED'
       WHEN state = 'SUCCEEDED' THEN 'READY'
       WHEN state IN ('FAILED','LOST') THEN 'PROCESSING_FAILED'
       WHEN state = 'CANCELLED' THEN 'DELETING' END AS pushed_package_state,
  CASE WHEN state = 'NOT_PROCESSING' THEN 'UPLOADED'
       WHEN state = 'SUCCEEDED' THEN 'READY'
       WHEN state IN ('FAILED','LOST') THEN 'PROCESSING_FAILED'
       ELSE 'UNAVAILABLE' END AS inferred_package_state
FROM job_state
"""


def completion_ever(spark: SparkSession, base: str) -> DataFrame:
    """Per job, whether any terminal state was ever recorded."""
    return V.completion_ever(read_table(spark, base, "job_state"))


COMPLETION_EVER_SQL = """
SELECT job_id, bool_or(state IN ('NOT_PROCESSING','SUCCEEDED','FAILED','LOST')) AS completed
FROM job_state GROUP BY job_id
"""


def completion_current(spark: SparkSession, base: str) -> DataFrame:
    """Per job, whether its current state is terminal or cancelled."""
    return V.completion_current(read_table(spark, base, "job_state"))


COMPLETION_CURRENT_SQL = "WITH " + CURRENT_STATE_CTE + """
SELECT job_id, state IN ('NOT_PROCESSING','SUCCEEDED','FAILED','LOST','CANCELLED') AS completed FROM cur
"""


def org_load(spark: SparkSession, base: str) -> DataFrame:
    """Per organization with a quota: running jobs, waiting work and slots."""
    return V.org_load(_view(spark, base), read_table(spark, base, "organization_quota"))


ORG_LOAD_SQL = "WITH " + CURRENT_STATE_CTE + """,
v AS (SELECT j.organization_id, c.state FROM jobs j JOIN cur c ON c.job_id = j.id)
SELECT q.organization_id,
       (SELECT count(*) FROM v WHERE v.organization_id = q.organization_id AND v.state = 'RUNNING') AS running,
       coalesce((SELECT bool_or(v.state = 'AVAILABLE') FROM v WHERE v.organization_id = q.organization_id), false) AS has_available,
       q.slots_allowed
FROM organization_quota q
"""


def state_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (job, state): the ledger's retry count."""
    return V.state_counts(read_table(spark, base, "job_state"))


STATE_COUNTS_SQL = "SELECT job_id, state, count(*) AS n FROM job_state GROUP BY job_id, state"


def last_submitted_by_org(spark: SparkSession, base: str) -> DataFrame:
    """Latest submission per organization; never submitted sorts first."""
    return V.last_submitted(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"))


SUBMISSION_CTE = """
sub AS (SELECT job_id, max(sent_at) AS s FROM job_state WHERE state = 'SUBMITTED' GROUP BY job_id),
js AS (SELECT j.id, j.organization_id, j.user_id,
              coalesce(sub.s, j.submitted_at, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS submission
       FROM jobs j LEFT JOIN sub ON sub.job_id = j.id)
"""

LAST_SUBMITTED_BY_ORG_SQL = "WITH " + SUBMISSION_CTE + """
SELECT organization_id, max(submission) AS last_submitted FROM js GROUP BY organization_id
"""


def last_submitted_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Latest submission per organization and user; jobs without a user give no row."""
    return V.last_submitted(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"), by_user=True)


LAST_SUBMITTED_BY_USER_SQL = "WITH " + SUBMISSION_CTE + """
SELECT organization_id, user_id, max(submission) AS last_submitted FROM js
WHERE user_id IS NOT NULL GROUP BY organization_id, user_id
"""


def org_state_summary(spark: SparkSession, base: str) -> DataFrame:
    """Jobs per organization, current state and stored completed flag."""
    return V.org_state_summary(_view(spark, base))


ORG_STATE_SUMMARY_SQL = "WITH " + CURRENT_STATE_CTE + """
SELECT j.organization_id, c.state, j.completed, count(*) AS jobs, min(j.created_at) AS oldest_created_at
FROM jobs j JOIN cur c ON c.job_id = j.id GROUP BY 1, 2, 3
"""


def completion_drift(spark: SparkSession, base: str) -> DataFrame:
    """Jobs whose stored completed flag disagrees with either completion rule."""
    return V.completion_drift(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"))


COMPLETION_DRIFT_SQL = "WITH " + CURRENT_STATE_CTE + """,
ev AS (SELECT job_id, bool_or(state IN ('NOT_PROCESSING','SUCCEEDED','FAILED','LOST')) AS ever FROM job_state GROUP BY job_id),
x AS (SELECT j.id, j.organization_id, j.completed AS stored, ev.ever,
             c.state IN ('NOT_PROCESSING','SUCCEEDED','FAILED','LOST','CANCELLED') AS "current", c.state
      FROM jobs j JOIN cur c ON c.job_id = j.id JOIN ev ON ev.job_id = j.id)
SELECT * FROM x WHERE stored <> ever OR stored <> "current"
"""
