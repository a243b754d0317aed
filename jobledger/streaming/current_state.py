"""Each job's current state and completion flag, kept up to date from the state log stream.

Any lateness is accepted, so there is no watermark: the aggregation keeps one small
row per job in the state store (current-state struct and completion flag), and a
late row with an older event time simply loses the ``max``.  Update mode emits only
the jobs a micro-batch changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.functions.states import TERMINAL, is_in, latest_key
from jobledger.sources.ledger import SCHEMAS
from jobledger.streaming.sinks import newest_per_key, read_batches, run_to_end, stream_source, write_batch

RESULT_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("completed", T.BooleanType()),
])


def current_state_updates(states: DataFrame) -> DataFrame:
    """Streaming aggregation: per job the latest state row and the live completion rule."""
    agg = states.groupBy("job_id").agg(
        F.max(latest_key("sent_at", "created_at", "id", "state")).alias("cur"),
        F.bool_or(is_in(F.col("state"), TERMINAL)).alias("completed"))
    return agg.select("job_id", F.col("cur.state").alias("state"), F.col("cur.sent_at").alias("sent_at"),
                      "completed")


def stream_current_state(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None):
    """Run the stream over everything now in ``source`` and return the finished query."""
    states = stream_source(spark, source, SCHEMAS["job_state"], max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, "current_state", batch_id)

    writer = current_state_updates(states).writeStream.outputMode("update").foreachBatch(sink)
    return run_to_end(writer, checkpoint, spark)


def read_current_state(spark: SparkSession, out: str) -> DataFrame:
    """The kept table: the newest emitted row of every job."""
    return newest_per_key(read_batches(spark, out, "current_state", RESULT_SCHEMA), ["job_id"])
