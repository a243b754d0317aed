"""Scheduling jobs: eligibility, fair selection, the next pick and quota use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import fairness as FA
from jobledger.operators import replay as RP
from jobledger.plans.profile import AS_OF
from jobledger.plans.views import CURRENT_STATE_CTE, SUBMISSION_CTE
from jobledger.sources.ledger import read_ledger


def _ledger(spark: SparkSession, base: str):
    ledger = read_ledger(spark, base, validate=False)
    return ledger["jobs"], ledger["job_state"], ledger["payloads"], ledger["organization_quota"]


def eligible_jobs(spark: SparkSession, base: str) -> DataFrame:
    """Waiting jobs that may start now under quotas and package exclusion."""
    return FA.eligible_jobs(*_ledger(spark, base))


def fair_share(spark: SparkSession, base: str) -> DataFrame:
    """The waiting jobs selected in one fair pass, with their launch-order keys."""
    jobs, states, payloads, quotas = _ledger(spark, base)
    return FA.fair_share(FA.eligible_jobs(jobs, states, payloads, quotas))


def next_job(spark: SparkSession, base: str, k: int = 1) -> DataFrame:
    """The next job to launch by fair ordering."""
    return FA.next_jobs(FA.eligible_jobs(*_ledger(spark, base)), k)


def quota_utilization(spark: SparkSession, base: str) -> DataFrame:
    """Per organization with a quota: in motion, free, waiting, eligible and selected counts."""
    return FA.quota_utilization(*_ledger(spark, base))


ELIGIBLE_CTE = CURRENT_STATE_CTE + "," + SUBMISSION_CTE + """,
pool AS (
  SELECT j.id, j.organization_id, j.user_id, p.package_id, c.state, c.sent_at, q.slots_allowed
  FROM jobs j JOIN cur c ON c.job_id = j.id JOIN payloads p ON p.id = j.payload_id
  JOIN organization_quota q ON q.organization_id = j.organization_id
  WHERE NOT j.completed AND j.user_id IS NOT NULL),
motion AS (SELECT * FROM pool WHERE state IN ('SUBMITTED','SENT','PENDING','RUNNING')),
lsu AS (SELECT organization_id, user_id, max(submission) AS last_submitted FROM js
        WHERE user_id IS NOT NULL GROUP BY 1, 2),
el AS (
  SELECT a.id, a.organization_id, a.user_id, a.package_id, a.sent_at,
         (SELECT count(*) FROM motion m WHERE m.organization_id = a.organization_id) AS in_motion,
         a.slots_allowed, l.last_submitted
  FROM pool a LEFT JOIN lsu l ON l.organization_id = a.organization_id AND l.user_id = a.user_id
  WHERE a.state = 'AVAILABLE'
    AND (SELECT count(*) FROM motion m WHERE m.organization_id = a.organization_id) < a.slots_allowed
    AND NOT EXISTS (SELECT 1 FROM motion m WHERE m.organization_id = a.organization_id
                    AND m.package_id IS NOT DISTINCT FROM a.package_id))
"""

ELIGIBLE_JOBS_SQL = "WITH " + ELIGIBLE_CTE + "SELECT * FROM el"

FAIR_SHARE_CTE = ELIGIBLE_CTE + """,
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY organization_id, package_id
                                                  ORDER BY last_submitted, sent_at, id) AS rn FROM el) WHERE rn = 1),
t AS (SELECT *, row_number() OVER (PARTITION BY organization_id, user_id ORDER BY sent_at, id) AS turn FROM f),
s AS (SELECT *, row_number() OVER (PARTITION BY organization_id ORDER BY turn, last_submitted, sent_at, id) AS slot
      FROM t),
fs AS (SELECT id, organization_id, user_id, package_id, turn, slot, last_submitted, sent_at,
              (in_motion + slot - 1)::DOUBLE / slots_allowed AS load
       FROM s WHERE slot <= slots_allowed - in_motion)
"""

FAIR_SHARE_SQL = "WITH " + FAIR_SHARE_CTE + "SELECT * FROM fs"

NEXT_JOB_SQL = "WITH " + ELIGIBLE_CTE + """
SELECT id, organization_id, user_id, package_id, last_submitted, in_motion, slots_allowed, sent_at FROM el
ORDER BY last_submitted, in_motion::DOUBLE / slots_allowed, sent_at, id LIMIT 1
"""

QUOTA_UTILIZATION_SQL = "WITH " + FAIR_SHARE_CTE + """
SELECT q.organization_id, q.slots_allowed,
  (SELECT count(*) FROM motion m WHERE m.organization_id = q.organization_id) AS in_motion,
  greatest(q.slots_allowed - (SELECT count(*) FROM motion m WHERE m.organization_id = q.organization_id), 0)
    AS free_slots,
  (SELECT count(*) FROM pool p WHERE p.organization_id = q.organization_id AND p.state = 'AVAILABLE') AS waiting,
  (SELECT count(*) FROM el WHERE el.organization_id = q.organization_id) AS eligible,
  (SELECT count(*) FROM fs WHERE fs.organization_id = q.organization_id) AS selected
FROM organization_quota q
"""


def scheduler_replay(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The exact launch order of the single-pick scheduling loop until nothing more can start."""
    jobs, states, payloads, quotas = _ledger(spark, base)
    return RP.scheduler_replay(FA.eligible_jobs(jobs, states, payloads, quotas), quotas, as_of)
