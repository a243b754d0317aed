"""Alarm windows over service logs read as a stream.

Lines may arrive out of time order and none may be dropped as late, so the windowed
count runs without a watermark in update mode: each micro-batch emits the windows
it changed, and the kept table holds the newest count per (rule, window).  The
state is one counter per rule and window, which grows with time covered, not with
log volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.operators.alarms import ALARM_RULES, rule_hits
from jobledger.sources.ledger import SCHEMAS
from jobledger.streaming.sinks import newest_per_key, read_batches, run_to_end, stream_source, write_batch

RESULT_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n", T.LongType()),
    T.StructField("firing", T.BooleanType()),
])


def alarm_counts(logs: DataFrame, rules=ALARM_RULES) -> DataFrame:
    counts = rule_hits(logs, rules).groupBy("rule", "window_start", "window_end", "threshold").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("rule", "window_start", "window_end", "n", (F.col("n") >= F.col("threshold")).alias("firing"))


def stream_log_alarms(spark: SparkSession, source: str, out: str, checkpoint: str, rules=ALARM_RULES,
                      max_files: int | None = None):
    logs = stream_source(spark, source, SCHEMAS["service_logs"], max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, "alarms", batch_id)

    writer = alarm_counts(logs, rules).writeStream.outputMode("update").foreachBatch(sink)
    return run_to_end(writer, checkpoint, spark)


def read_log_alarms(spark: SparkSession, out: str) -> DataFrame:
    return newest_per_key(read_batches(spark, out, "alarms", RESULT_SCHEMA), ["rule", "window_start"])
