"""Jobs that tell how things turned out: why tasks fail, when packages get ready, what still waits, what can go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import outcomes as OU
from jobledger.plans.events import DECODE_CTE, PAYLOAD_CTE
from jobledger.plans.views import CURRENT_STATE_CTE
from jobledger.sources.ledger import read_raw_events, read_table


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, name) for name in names]


def failure_profile(spark: SparkSession, base: str) -> DataFrame:
    """Why tasks fail: failures by payload kind, file type and exit code, and how many jobs recovered."""
    return OU.failure_profile(read_raw_events(spark, base), *_tables(spark, base, "jobs", "job_state", "payloads"))


def time_to_ready(spark: SparkSession, base: str) -> DataFrame:
    """How long each finished upload's package took to become ready, and how many imports failed before."""
    return OU.time_to_ready(*_tables(spark, base, "jobs", "job_state", "payloads", "packages"))


def daily_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Jobs per organization and state at each day's end, as reported then and as corrected later."""
    return OU.daily_backlog(*_tables(spark, base, "jobs", "job_state"))


def staging_cleanup(spark: SparkSession, base: str) -> DataFrame:
    """Staged files with the jobs that name them, and whether their space can be freed."""
    return OU.staging_cleanup(*_tables(spark, base, "jobs", "job_state", "payloads"))


def failure_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Everything recorded about each failed or lost job, in order of time."""
    raw = read_raw_events(spark, base)
    jobs, states, attempts, manifests, logs = _tables(spark, base, "jobs", "job_state", "launch_attempts", "stored_manifests", "service_logs")
    return OU.failure_timeline(jobs, states, attempts, raw, manifests, logs)


FAILURE_PROFILE_SQL = "WITH " + PAYLOAD_CTE + "," + CURRENT_STATE_CTE + r""",
codes AS (SELECT message_id, received_at, json_extract_string(body, '$.detail.containers[0].exitCode') AS c FROM raw_events WHERE json_valid(body)),
f AS (SELECT DISTINCT rp.job_id, rp.sent_at, rp.kind, json_extract_string(rp.payload, '$.fileType') AS file_type,
             CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS exit_code
      FROM rp JOIN codes USING (message_id, received_at) WHERE rp.error IS NULL AND rp.state = 'FAILED')
SELECT kind, file_type, exit_code, count(*) AS failures, count(DISTINCT f.job_id) AS jobs,
       count(DISTINCT f.job_id) FILTER (WHERE cur.state = 'SUCCEEDED') AS recovered,
       min(f.sent_at) AS first_failed, max(f.sent_at) AS last_failed
FROM f LEFT JOIN cur USING (job_id) GROUP BY kind, file_type, exit_code
"""

TIME_TO_READY_SQL = """
WITH j AS (SELECT j.id AS job_id, j.organization_id, p.package_id, p.kind FROM jobs j JOIN payloads p ON p.id = j.payload_id
           WHERE p.package_id IS NOT NULL),
u AS (SELECT job_id, organization_id, package_id, min(sent_at) AS uploaded_at
      FROM j JOIN job_state s USING (job_id) WHERE kind = 'upload' AND state = 'NOT_PROCESSING' GROUP BY ALL),
i AS (SELECT organization_id, package_id, job_id AS import_id, state, sent_at FROM j JOIN job_state s USING (job_id) WHERE kind = 'workflow'),
r AS (SELECT u.*, (SELECT min(sent_at) FROM i WHERE i.organization_id = u.organization_id AND i.package_id = u.package_id
                   AND state = 'SUCCEEDED' AND sent_at >= uploaded_at) AS ready_at FROM u)
SELECT *, (epoch_us(ready_at) - epoch_us(uploaded_at)) / 1e6 AS wait_seconds,
       (SELECT count(DISTINCT import_id) FROM i WHERE i.organization_id = r.organization_id AND i.package_id = r.package_id
        AND state IN ('FAILED', 'LOST') AND sent_at >= uploaded_at AND (ready_at IS NULL OR sent_at < ready_at)) AS failed_imports,
       NOT EXISTS (SELECT 1 FROM packages k WHERE k.organization_id = r.organization_id AND k.package_id = r.package_id) AS deleted
FROM r
"""

DAILY_BACKLOG_SQL = """
WITH d AS (SELECT unnest(generate_series(min(sent_at)::DATE, max(sent_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM job_state),
s AS (SELECT d.day, j.organization_id, s.job_id,
             arg_max(state, (sent_at, s.created_at, s.id)) AS c,
             arg_max(state, (sent_at, s.created_at, s.id)) FILTER (WHERE s.created_at < (day + INTERVAL 1 DAY)::TIMESTAMPTZ) AS r
      FROM job_state s JOIN jobs j ON j.id = s.job_id JOIN d ON s.sent_at < (day + INTERVAL 1 DAY)::TIMESTAMPTZ
      GROUP BY d.day, j.organization_id, s.job_id),
e AS (SELECT day, organization_id, c AS state, 0 AS r, 1 AS c, CASE WHEN c IS DISTINCT FROM r THEN 1 ELSE 0 END AS m FROM s
      UNION ALL SELECT day, organization_id, r, 1, 0, 0 FROM s WHERE r IS NOT NULL)
SELECT day, organization_id, state, sum(r) AS reported, sum(c) AS corrected, sum(m) AS misreported FROM e GROUP BY day, organization_id, state
"""

STAGING_CLEANUP_SQL = "WITH " + CURRENT_STATE_CTE + """,
f AS (SELECT DISTINCT j.id AS job_id, p.kind, unnest(json_transform(json_extract(p.payload, '$.files'), '["VARCHAR"]')) AS path
      FROM jobs j JOIN payloads p ON p.id = j.payload_id WHERE json_type(p.payload, '$.files') = 'ARRAY'),
g AS (SELECT path, count(*) AS jobs,
             count(*) FILTER (WHERE state IS NULL OR state IN ('UPLOADING','AVAILABLE','SUBMITTED','SENT','PENDING','RUNNING')) AS unfinished,
             coalesce(bool_or(kind IN ('workflow', 'append') AND state = 'SUCCEEDED'), false) AS imported, max(sent_at) AS last_used
      FROM f LEFT JOIN cur USING (job_id) WHERE path IS NOT NULL GROUP BY path)
SELECT *, imported AND unfinished = 0 AS removable FROM g
"""

FAILURE_TIMELINE_SQL = "WITH " + DECODE_CTE + "," + CURRENT_STATE_CTE + r""",
bad AS (SELECT j.id FROM jobs j JOIN cur ON cur.job_id = j.id WHERE cur.state IN ('FAILED', 'LOST')),
named AS (SELECT line, ts, message, lower(x) AS job_id FROM (SELECT row_number() OVER () AS line, * FROM service_logs),
          unnest(regexp_extract_all(message, 'job=([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})', 1)) AS u(x)),
e AS (SELECT job_id, sent_at AS "at", 'state' AS source, state AS entry FROM job_state
      UNION ALL SELECT job_id, sent_at, 'launch', outcome FROM launch_attempts
      UNION ALL SELECT job_id, sent_at, 'message', state FROM dec WHERE error IS NULL
      UNION ALL SELECT b.id, stored_at, 'manifest', address FROM stored_manifests m JOIN bad b ON m.address = 'jobs/' || b.id || '/manifest.json'
      UNION ALL SELECT job_id, ts, 'log', message FROM (SELECT DISTINCT * FROM named)),
g AS (SELECT job_id, "at", source, entry, count(*) AS copies FROM e WHERE job_id IN (SELECT id FROM bad) GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY job_id ORDER BY "at") AS position FROM g
"""
