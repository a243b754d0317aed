"""Log alarms and audits of the state log and the message queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobledger.operators import alarms as AL
from jobledger.operators import audit as AU
from jobledger.sources.ledger import read_table


def log_alarms(spark: SparkSession, base: str) -> DataFrame:
    """Matching log lines per alarm rule and tumbling window, with the firing flag."""
    return AL.log_alarms(read_table(spark, base, "service_logs"))


def arrival_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of arrival lag per state, to size lateness limits."""
    return AU.arrival_lag_quantiles(read_table(spark, base, "job_state"))


def state_log_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Redelivered state rows collapsed so each recorded event counts once."""
    return AU.state_log_dedup(read_table(spark, base, "job_state"))


def out_of_order_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """State rows that arrived after a newer event of the same job."""
    return AU.out_of_order_arrivals(read_table(spark, base, "job_state"))


def alarm_impact(spark: SparkSession, base: str) -> DataFrame:
    """Per firing alarm and organization: the log lines that name its jobs, those jobs and how many are open."""
    return AL.alarm_impact(read_table(spark, base, "service_logs"), read_table(spark, base, "jobs"))


def _rule_rows() -> str:
    return ",\n".join(f"('{r.name}', '{r.pattern}', {r.period_s}, {r.threshold})" for r in AL.ALARM_RULES)


LOG_ALARMS_SQL = f"""
WITH rules(rule, pattern, period_s, threshold) AS (VALUES {_rule_rows()}),
hits AS (SELECT r.rule, r.threshold, r.period_s,
                epoch_us(l.ts) - (epoch_us(l.ts) % (r.period_s * 1000000)) AS start_us
         FROM service_logs l JOIN rules r ON contains(l.message, r.pattern))
SELECT rule, make_timestamptz(start_us) AS window_start, make_timestamptz(start_us + period_s * 1000000) AS window_end,
       count(*) AS n, count(*) >= any_value(threshold) AS firing
FROM hits GROUP BY rule, start_us, period_s
"""

ALARM_IMPACT_SQL = "WITH al AS (" + LOG_ALARMS_SQL + r"""),
rules(rule, pattern, period_s, threshold) AS (VALUES """ + _rule_rows() + r"""),
hits AS (SELECT row_number() OVER () AS line, message, ts FROM service_logs),
named AS (SELECT DISTINCT al.rule, al.window_start, h.line, lower(x) AS id
          FROM hits h JOIN rules r ON contains(h.message, r.pattern) JOIN al ON al.rule = r.rule AND al.firing
           AND h.ts >= al.window_start AND h.ts < al.window_end,
          unnest(regexp_extract_all(h.message, 'job=([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})', 1)) AS u(x))
SELECT rule, window_start, j.organization_id, count(DISTINCT line) AS lines, count(DISTINCT n.id) AS jobs,
       count(DISTINCT n.id) FILTER (WHERE j.completed = false) AS open_jobs
FROM named n LEFT JOIN jobs j ON j.id = n.id GROUP BY rule, window_start, j.organization_id
"""

STATE_LOG_DEDUP_SQL = """
SELECT job_id, state, sent_at, min(created_at) AS created_at, arg_min(id, (created_at, id)) AS state_id,
       count(*) AS copies
FROM job_state GROUP BY job_id, state, sent_at
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
SELECT r.id AS state_id, r.job_id, r.state, r.sent_at, r.created_at, count(*) AS overtaken_by
FROM job_state r JOIN job_state s ON s.job_id = r.job_id AND s.sent_at > r.sent_at AND s.created_at < r.created_at
GROUP BY r.id, r.job_id, r.state, r.sent_at, r.created_at
"""


def job_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per organization and payload kind: launch wait and run time percentiles."""
    return AU.job_latency(read_table(spark, base, "jobs"), read_table(spark, base, "job_state"),
                          read_table(spark, base, "payloads"))
