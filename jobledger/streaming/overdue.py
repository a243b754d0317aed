"""Event-time timers that flag jobs left RUNNING or UPLOADING too long.

A job becomes overdue

* RUNNING: ``stale_hours`` after its latest submission; never without one;
* UPLOADING: ``stuck_minutes`` after its first UPLOADING event, which later ones neither clear nor
  postpone, unless the job has already used up ``max_retries`` uploads.

Spark keeps each job's latest state, latest submission and number of uploads, whatever order
the rows arrive in; no row is too late.  After each micro-batch the jobs in flight are
compared with the stream's clock, the newest event time seen less ``lateness``.  A job still
waiting past its time is emitted, once per overdue episode.  The jobs in flight are written
anew with each batch, so a batch reads one small table and never earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.session import cut_lineage
from jobledger.sources.ledger import SCHEMAS
from jobledger.sources.paths import path_exists
from jobledger.streaming.sinks import batch_path, read_batches, run_to_end, stream_source, write_batch

OUTPUT_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("since", T.TimestampType()),
    T.StructField("overdue_at", T.TimestampType()),
])
#: Jobs in flight; the row without a job carries the newest event time in ``since``.
WAITING_SCHEMA = T.StructType([*OUTPUT_SCHEMA.fields, T.StructField("emitted", T.BooleanType())])


def latest_per_job(states: DataFrame) -> DataFrame:
    """Per job: its latest state row, latest submission, and first and number of uploads."""
    return states.groupBy("job_id").agg(
        F.max(F.struct("sent_at", "created_at", "id", "state")).alias("last"),
        F.max(F.when(F.col("state") == "SUBMITTED", F.col("sent_at"))).alias("submitted"),
        F.min(F.when(F.col("state") == "UPLOADING", F.col("sent_at"))).alias("first_upload"),
        F.count(F.when(F.col("state") == "UPLOADING", 1)).alias("uploads"))


def with_deadline(jobs: DataFrame, stale_hours: float = 12, stuck_minutes: float = 30,
                  max_retries: int = 10) -> DataFrame:
    """When each job of ``latest_per_job`` is overdue; null if it is not waiting for anything."""
    running = F.col("last.state") == "RUNNING"
    since = F.when(running, F.col("submitted")).otherwise(F.col("first_upload"))
    seconds = F.when(running, stale_hours * 3600).when(
        (F.col("last.state") == "UPLOADING") & (F.col("uploads") <= max_retries), stuck_minutes * 60)
    overdue_at = since + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return jobs.select("job_id", F.col("last.state").alias("state"), since.alias("since"), overdue_at.alias("overdue_at"))


def stream_overdue(spark: SparkSession, source: str, out: str, checkpoint: str, lateness: str = "1 hour",
                   max_files: int | None = None, **thresholds):
    """Run the timers over everything available; ``read_overdue`` gives the emitted rows."""
    states = stream_source(spark, source, SCHEMAS["job_state"], max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = cut_lineage(batch)
        before = session.createDataFrame([], WAITING_SCHEMA)
        if path_exists(session, batch_path(out, "waiting", batch_id - 1)):
            before = session.read.schema(WAITING_SCHEMA).parquet(batch_path(out, "waiting", batch_id - 1))
        newest = changed.select(F.col("last.sent_at").alias("t")).union(
            before.where("job_id is null").select("since")).agg(F.max(F.unix_micros("t")).alias("t")).first()["t"]
        clock = F.timestamp_micros(F.lit(newest).cast("bigint"))
        # A changed job keeps its mark only while it is in the same episode.
        old = before.where("job_id is not null")
        marks = old.where("emitted").select("job_id", "state", "since", "emitted")
        now = with_deadline(changed, **thresholds).where("overdue_at is not null").join(
            marks, ["job_id", "state", "since"], "left").select(*OUTPUT_SCHEMA.fieldNames(), F.coalesce("emitted", F.lit(False)).alias("emitted"))
        waiting = old.join(changed, "job_id", "left_anti").unionByName(now)
        due = F.col("overdue_at") <= clock - F.expr(f"interval {lateness}")
        checked = cut_lineage(waiting.withColumn("due", F.coalesce(due, F.lit(False))))
        write_batch(checked.where("due and not emitted").select(*OUTPUT_SCHEMA.fieldNames()), out, "overdue", batch_id)
        mark = session.range(1).select(
            F.lit(None).cast("string").alias("job_id"), F.lit(None).cast("string").alias("state"),
            clock.alias("since"), F.lit(None).cast("timestamp").alias("overdue_at"), F.lit(False).alias("emitted"))
        write_batch(checked.withColumn("emitted", F.col("emitted") | F.col("due"))
                    .select(*WAITING_SCHEMA.fieldNames()).unionByName(mark), out, "waiting", batch_id)

    writer = latest_per_job(states).writeStream.outputMode("update").foreachBatch(sink)
    return run_to_end(writer, checkpoint, spark)


def read_overdue(spark: SparkSession, out: str) -> DataFrame:
    """Every overdue episode emitted so far."""
    return read_batches(spark, out, "overdue", OUTPUT_SCHEMA).drop("batch_id")
