"""How jobs and packages turned out: failures, time until a package is ready, daily backlog, files to free."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.exprs import one_json_object
from jobledger.functions.ids import manifest_address
from jobledger.functions.running import running
from jobledger.functions.states import IN_MOTION, is_in, latest_key
from jobledger.operators.alarms import JOB_IN_LINE
from jobledger.operators.events import TASK_EVENT_SCHEMA, decode_task_events, match_task_events
from jobledger.operators.manifests import attach_payloads
from jobledger.operators.views import current_state, states_of
from jobledger.session import cut_lineage

UNFINISHED = ("UPLOADING", "AVAILABLE", *IN_MOTION)
#: How a whole number is written in a message, as a JSON number or as text.
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
_PACKAGE = ["organization_id", "package_id"]


def failure_profile(raw: DataFrame, jobs: DataFrame, states: DataFrame, payloads: DataFrame) -> DataFrame:
    """Task failures by payload kind, file type and exit code, and how many of their jobs succeeded in the end.

    A failure delivered several times counts once.  The exit code is that of the first container; it is
    null if it is absent or no whole number.  Failures of unknown jobs or payloads are left out.
    """
    failed = match_task_events(decode_task_events(raw, keep_body=True).where("state = 'FAILED'"), jobs).where("stage = 'accepted'")
    first = F.get(one_json_object(F.col("body"), TASK_EVENT_SCHEMA).getField("detail").getField("containers"), 0)
    code = first.getField("exitCode")
    once = failed.select("job_id", "payload_id", "sent_at", F.when(code.rlike(WHOLE_NUMBER), code.try_cast("bigint")).alias("exit_code")).distinct()
    # One row per job and exit code before payloads are looked up and parsed.
    per_job = cut_lineage(once.groupBy("job_id", "payload_id", "exit_code").agg(
        F.count(F.lit(1)).alias("failures"), F.min("sent_at").alias("first_failed"), F.max("sent_at").alias("last_failed")))
    now = current_state(states_of(states, per_job.select(F.col("job_id").alias("id")))).select("job_id", (F.col("state") == "SUCCEEDED").alias("recovered"))
    known = attach_payloads(per_job, payloads).where("payload_error is null").join(now, "job_id", "left")
    return known.groupBy("kind", F.get_json_object("payload", "$.fileType").alias("file_type"), "exit_code").agg(
        F.sum("failures").alias("failures"), F.count(F.lit(1)).alias("jobs"), F.count_if("recovered").alias("recovered"),
        F.min("first_failed").alias("first_failed"), F.max("last_failed").alias("last_failed"))


def time_to_ready(jobs: DataFrame, states: DataFrame, payloads: DataFrame, packages: DataFrame) -> DataFrame:
    """Per finished upload: when an import next made its package ready, and how many imports failed before that.

    All events of a package are read backwards in time, so each upload and failure meets the next success as
    the last one seen.  Uploads and failures that wait for the same success then form a group in which a
    running total counts the failures after each upload.  No upload is paired with an import.
    """
    kinds = payloads.where("package_id is not null and kind in ('upload', 'workflow')").select(
        F.col("id").alias("payload_id"), "package_id", (F.col("kind") == "upload").alias("is_upload"))
    known = jobs.select(F.col("id").alias("job_id"), "organization_id", "payload_id").join(kinds, "payload_id")
    # Turns at one instant, backwards: a failure comes after a success, an upload before both.
    turn = (F.when(F.col("is_upload") & (F.col("state") == "NOT_PROCESSING"), 2)
            .when(~F.col("is_upload") & (F.col("state") == "SUCCEEDED"), 1)
            .when(~F.col("is_upload") & F.col("state").isin("FAILED", "LOST"), 0))
    events = states.where(F.col("state").isin("NOT_PROCESSING", "SUCCEEDED", "FAILED", "LOST")).join(known, "job_id").select(
        *_PACKAGE, "job_id", turn.alias("turn"), (-F.unix_micros("sent_at")).alias("back")).where("turn is not null")
    # An upload is finished at its first such event.
    events = events.groupBy(*_PACKAGE, "job_id", "turn", F.when(F.col("turn") < 2, F.col("back")).alias("_at")).agg(F.max("back").alias("back")).drop("_at")
    order = ["back", "turn", "job_id"]
    met = running(events.withColumn("ready", F.when(F.col("turn") == 1, F.col("back"))), _PACKAGE, order, maxima=["ready"])
    waiting = met.where("turn <> 1").withColumn("ready", F.coalesce("ready", F.lit(1)))  # times are negative: 1 is never
    waits = [*_PACKAGE, "ready"]
    # An import counts once, by its last failure before the success.
    once = waiting.groupBy(*waits, "job_id", "turn").agg(F.min("back").alias("back")).withColumn(
        "failed_imports", F.when(F.col("turn") == 0, 1).otherwise(0).cast("bigint"))
    uploads = running(once, waits, order, sums=["failed_imports"]).where("turn = 2")
    there = packages.select(*_PACKAGE, F.lit(False).alias("_gone")).distinct()
    ready = F.when(F.col("ready") <= 0, -F.col("ready"))
    return uploads.join(there, _PACKAGE, "left").select(
        "job_id", *_PACKAGE, F.timestamp_micros(-F.col("back")).alias("uploaded_at"), F.timestamp_micros(ready).alias("ready_at"),
        ((ready + F.col("back")) / 1e6).alias("wait_seconds"), "failed_imports", F.coalesce("_gone", F.lit(True)).alias("deleted"))


def daily_backlog(jobs: DataFrame, states: DataFrame) -> DataFrame:
    """Jobs per organization and state at the end of each UTC day, as known then and as corrected by later rows.

    ``misreported`` counts the corrected ones that had another reported state, or none.  Each job adds a row
    only for the days on which its state changes; totals between changes are filled in per organization.
    """
    day, known = F.unix_date(F.to_date("sent_at")), F.unix_date(F.to_date(F.greatest("sent_at", "created_at")))
    last = states.agg(F.max(day).alias("last")).first()["last"]
    key = latest_key("sent_at", "created_at", "id", "state")
    seen = states.select("job_id", F.explode(F.array(
        F.struct(day.alias("day"), key.alias("corrected"), F.when(known == day, key).alias("reported")),
        F.struct(known.alias("day"), F.when(known == day, key).alias("corrected"), key.alias("reported")))).alias("s"))
    daily = seen.where(F.col("s.day") <= F.lit(last)).groupBy("job_id", "s.day").agg(
        F.max("s.corrected").alias("corrected"), F.max("s.reported").alias("reported"))
    # A job has at most one row per day here, so these windows stay small.
    past = Window.partitionBy("job_id").orderBy("day")
    pairs = daily.select("job_id", "day", F.max("corrected").over(past).getField("state").alias("corrected"),
                         F.max("reported").over(past).getField("state").alias("reported"), F.lead("day").over(past).alias("until"))
    owner = jobs.select(F.col("id").alias("job_id"), "organization_id")
    group = ["organization_id", "corrected", "reported"]
    changes = pairs.join(owner, "job_id").select(*group, F.explode(F.array(
        F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))).alias("c")).where(
        "c.day is not null").groupBy(*group, "c.day").agg(F.sum("c.n").alias("n"))
    # One row per day at most.
    steps = Window.partitionBy(*group).orderBy("day")
    level = changes.select(*group, "day", F.sum("n").over(steps).alias("n"), F.lead("day", 1, (last or 0) + 1).over(steps).alias("until")).where("n > 0")
    days = level.withColumn("day", F.explode(F.sequence(F.col("day"), F.col("until") - 1)))
    wrong = F.when(F.col("corrected").eqNullSafe(F.col("reported")), 0).otherwise(F.col("n"))
    zero = F.lit(0).cast("bigint")
    counts = days.select("day", "organization_id", F.explode(F.array(
        F.struct(F.col("corrected").alias("state"), zero.alias("reported"), F.col("n").alias("corrected"), wrong.alias("misreported")),
        F.struct(F.col("reported").alias("state"), F.col("n").alias("reported"), zero.alias("corrected"), zero.alias("misreported")))).alias("s"))
    return counts.where("s.state is not null").groupBy(F.date_from_unix_date("day").alias("day"), "organization_id", "s.state").agg(
        *[F.sum(f"s.{c}").alias(c) for c in ("reported", "corrected", "misreported")])


def staging_cleanup(jobs: DataFrame, states: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per staged file: the jobs that name it, how many are unfinished, and whether it can be removed.

    A file can go once a workflow or append job has imported it and no job that names it is unfinished.
    Only the file list of each payload is parsed.
    """
    files = F.from_json("payload", "files array<string>").getField("files")
    named = payloads.select(F.col("id").alias("payload_id"), F.col("kind").isin("workflow", "append").alias("imports"),
                            F.array_distinct(files).alias("files"))
    now = current_state(states).select("job_id", "state", "sent_at")
    j = jobs.select(F.col("id").alias("job_id"), "payload_id").join(named, "payload_id").join(now, "job_id", "left")
    open_job = F.col("state").isNull() | is_in(F.col("state"), UNFINISHED)
    done = F.coalesce(F.col("imports") & (F.col("state") == "SUCCEEDED"), F.lit(False))
    per_path = j.select(F.explode("files").alias("path"), open_job.alias("open"), done.alias("done"), "sent_at").where("path is not null").groupBy("path").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if("open").alias("unfinished"), F.bool_or("done").alias("imported"), F.max("sent_at").alias("last_used"))
    return per_path.withColumn("removable", F.col("imported") & (F.col("unfinished") == 0))


def failure_timeline(jobs: DataFrame, states: DataFrame, attempts: DataFrame, raw: DataFrame, manifests: DataFrame,
                     logs: DataFrame) -> DataFrame:
    """Everything recorded about each failed or lost job, in order of time, with equal records as one row.

    Records come from the state log, launch attempts, task messages, stored manifests and service logs.
    ``position`` is shared by records of the same instant.
    """
    failed = current_state(states).where("state in ('FAILED', 'LOST')").select("job_id").join(
        jobs.select(F.col("id").alias("job_id")), "job_id", "left_semi")

    def record(rows: DataFrame, at: str, source: str, entry: str) -> DataFrame:
        return rows.select("job_id", F.col(at).alias("at"), F.lit(source).alias("source"), F.col(entry).alias("entry"))

    ids = F.array_distinct(F.transform(F.regexp_extract_all("message", F.lit(JOB_IN_LINE), 1), F.lower))
    filed = failed.withColumn("address", manifest_address(F.col("job_id")))
    told = (record(states, "sent_at", "state", "state").union(record(attempts, "sent_at", "launch", "outcome"))
            .union(record(decode_task_events(raw).where("error is null"), "sent_at", "message", "state"))
            .union(record(logs.withColumn("job_id", F.explode(ids)), "ts", "log", "message"))
            .join(failed, "job_id", "left_semi").union(record(manifests.join(filed, "address"), "stored_at", "manifest", "address")))
    entries = cut_lineage(told.groupBy("job_id", "at", "source", "entry").agg(F.count(F.lit(1)).alias("copies")))
    instants = entries.groupBy("job_id", "at").agg(F.count(F.lit(1)).alias("own"))
    places = running(instants.withColumn("upto", F.col("own")), ["job_id"], ["at"], sums=["upto"]).select(
        "job_id", "at", (F.col("upto") - F.col("own") + 1).alias("position"))
    return entries.join(places, ["job_id", "at"]).select("job_id", "at", "source", "entry", "copies", "position")
