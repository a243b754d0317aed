"""Jobs over the ledger's past: load per organization and day, and fairness of launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import history as HI
from jobledger.plans.profile import AS_OF
from jobledger.sources.ledger import read_table


def org_concurrency(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Jobs in motion at once per organization and day, and time with a full quota, to size quotas."""
    return HI.org_concurrency(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"),
                              read_table(spark, base, "organization_quota"), as_of)


def fairness_audit(spark: SparkSession, base: str) -> DataFrame:
    """How many waiting users each past launch passed over, though it was their turn."""
    return HI.fairness_audit(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"))


ORG_CONCURRENCY_SQL = """
WITH r AS (SELECT j.organization_id, s.state, s.sent_at, lead(s.sent_at) OVER (PARTITION BY s.job_id
                  ORDER BY s.sent_at, s.created_at, s.id) AS nxt FROM job_state s JOIN jobs j ON j.id = s.job_id),
m AS (SELECT organization_id, sent_at AS a, least(coalesce(nxt, TIMESTAMPTZ '2024-03-29 00:00:00+00'),
             TIMESTAMPTZ '2024-03-29 00:00:00+00') AS b
      FROM r WHERE state IN ('SUBMITTED', 'SENT', 'PENDING', 'RUNNING')),
d AS (SELECT organization_id, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b, day
      FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day FROM m WHERE a < b)),
e AS (SELECT organization_id, day, t, sum(n) AS n
      FROM (SELECT organization_id, day, a AS t, 1 AS n FROM d WHERE a < b UNION ALL
            SELECT organization_id, day, b, -1 FROM d WHERE a < b) GROUP BY organization_id, day, t),
l AS (SELECT *, sum(n) OVER w AS jobs, epoch_us(lead(t) OVER w) - epoch_us(t) AS us
      FROM e WINDOW w AS (PARTITION BY organization_id, day ORDER BY t))
SELECT l.organization_id, CAST(day AS DATE) AS day, max(jobs) AS peak, sum(jobs * us) / 1e6 AS job_seconds,
       any_value(slots_allowed) AS slots_allowed,
       CASE WHEN any_value(slots_allowed) IS NOT NULL
            THEN coalesce(sum(us) FILTER (WHERE jobs >= slots_allowed AND jobs > 0), 0) / 1e6 END AS full_seconds
FROM l LEFT JOIN organization_quota q ON q.organization_id = l.organization_id GROUP BY l.organization_id, day
"""

FAIRNESS_AUDIT_SQL = """
WITH r AS (SELECT s.id, s.job_id, s.state, s.sent_at, j.organization_id, j.user_id,
                  lag(state) OVER w AS prv, lead(sent_at) OVER w AS nxt
           FROM job_state s JOIN jobs j ON j.id = s.job_id
           WINDOW w AS (PARTITION BY s.job_id ORDER BY s.sent_at, s.created_at, s.id)),
waits AS (SELECT * FROM r WHERE state = 'AVAILABLE' AND user_id IS NOT NULL),
launches AS (SELECT * FROM r WHERE state = 'SUBMITTED' AND prv = 'AVAILABLE' AND user_id IS NOT NULL),
pairs AS (SELECT DISTINCT l.id, l.sent_at, l.organization_id, l.user_id, w.user_id AS other
          FROM launches l JOIN waits w ON w.organization_id = l.organization_id AND w.user_id <> l.user_id
           AND w.sent_at <= l.sent_at AND (w.nxt IS NULL OR w.nxt > l.sent_at)),
asked AS (SELECT DISTINCT organization_id, user_id, sent_at FROM pairs UNION
          SELECT DISTINCT organization_id, other, sent_at FROM pairs),
prev AS (SELECT a.organization_id, a.user_id, a.sent_at, max(l.sent_at) AS p
         FROM asked a LEFT JOIN launches l ON l.organization_id = a.organization_id AND l.user_id = a.user_id
          AND l.sent_at < a.sent_at GROUP BY ALL),
late AS (SELECT pairs.id, count(*) AS n FROM pairs
         JOIN prev o ON o.organization_id = pairs.organization_id AND o.user_id = other AND o.sent_at = pairs.sent_at
         JOIN prev m ON m.organization_id = pairs.organization_id AND m.user_id = pairs.user_id AND m.sent_at = pairs.sent_at
         WHERE m.p IS NOT NULL AND (o.p IS NULL OR o.p < m.p) GROUP BY pairs.id)
SELECT l.id AS state_id, job_id, organization_id, user_id, sent_at, coalesce(n, 0) AS passed_over
FROM launches l LEFT JOIN late ON late.id = l.id
"""
