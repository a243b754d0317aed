"""Alarm rules over service logs: count matching lines per tumbling window.

Each rule has a pattern (case-sensitive substring), a window length and a
threshold.  Windows are aligned to the epoch.  Lines are matched against all rules
in one projection (the rule list is a literal array, not a joined table), and all
rules are counted in one aggregation even though their window lengths differ: the
window start is computed per row from the rule's own period.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlarmRule:
    name: str
    pattern: str
    period_s: int
    threshold: int


# The standard alarm rules: name, log text that counts, window seconds, firing threshold.
ALARM_RULES = (
    AlarmRule("scheduler_exit", "Scheduler completed without processing all events", 60, 1),
    AlarmRule("watchdog_exit", "WatchDog completed without processing all events", 60, 1),
    AlarmRule("scheduler_event_failures", "Scheduler failed to complete event", 300, 10),
    AlarmRule("watchdog_event_failures", "WatchDog failed to complete event", 300, 10),
    AlarmRule("upload_failures", "UploadComplete failed to complete upload", 60, 10),
    AlarmRule("create_job_failures", "CreateJob failed to create job", 60, 10),
    AlarmRule("get_job_failures", "GetJob failed to get job", 60, 10),
    AlarmRule("get_all_jobs_failures", "GetAllJobs failed to get all jobs", 60, 10),
)


def _rules_column(rules):
    return F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.pattern).alias("pattern"),
                              F.lit(r.period_s * 1_000_000).cast("bigint").alias("period"),
                              F.lit(r.threshold).alias("threshold")) for r in rules])


def rule_hits(logs: DataFrame, rules=ALARM_RULES, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (log line, matching rule) with the line's epoch-aligned window and its ``carry`` columns."""
    matched = logs.select("ts", *carry, F.explode(F.filter(_rules_column(rules),
                                                   lambda r: F.col("message").contains(r.getField("pattern"))))
                          .alias("r"))
    micros = F.unix_micros("ts")
    start = micros - F.pmod(micros, F.col("r.period"))
    return matched.select(F.col("r.rule").alias("rule"), F.timestamp_micros(start).alias("window_start"),
                          F.timestamp_micros(start + F.col("r.period")).alias("window_end"),
                          F.col("r.threshold").alias("threshold"), "ts", *carry)


def log_alarms(logs: DataFrame, rules=ALARM_RULES) -> DataFrame:
    """Per rule and window with at least one match: the count and whether it fires."""
    counts = rule_hits(logs, rules).groupBy("rule", "window_start", "window_end", "threshold").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("rule", "window_start", "window_end", "n", (F.col("n") >= F.col("threshold")).alias("firing"))


#: Where a log line names a job.
JOB_IN_LINE = r"job=([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12})"


def alarm_impact(logs: DataFrame, jobs: DataFrame, rules=ALARM_RULES) -> DataFrame:
    """Per firing window and organization: the lines that name its jobs, those jobs, and how many are still open.

    Ids that are no job's form a group with a null organization and no open jobs.  Repeated lines count
    each time.  The log is cut to the lines of firing windows before any id is searched for.
    """
    firing = log_alarms(logs, rules).where("firing").select("rule", "window_start")
    lines = rule_hits(logs, rules, carry=("message",)).join(firing, ["rule", "window_start"], "left_semi")
    # Equal lines go on as one, with their number.
    lines = lines.groupBy("rule", "window_start", "message").agg(F.count(F.lit(1)).alias("n"))
    ids = F.array_distinct(F.transform(F.regexp_extract_all("message", F.lit(JOB_IN_LINE), 1), F.lower))
    named = lines.withColumn("id", F.explode(ids)).join(
        jobs.select("id", "organization_id", (~F.col("completed")).alias("is_open")), "id", "left")
    window = ["rule", "window_start", "organization_id"]
    per_line = named.groupBy(*window, "message").agg(F.first("n").alias("n")).groupBy(*window).agg(F.sum("n").alias("lines"))
    per_job = named.groupBy(*window, "id").agg(F.coalesce(F.bool_or("is_open"), F.lit(False)).alias("is_open")).groupBy(*window).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if("is_open").alias("open_jobs"))
    same = [per_line[c].eqNullSafe(per_job[c]) for c in window]
    return per_line.join(per_job, same).select(*[per_line[c] for c in window], "lines", "jobs", "open_jobs")
