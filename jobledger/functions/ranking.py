"""Row numbers that stay distributed when one group holds a large share of the rows.

``row_number()`` over ``Window.partitionBy(g)`` sorts each group inside one task, so a
group holding a third of the data becomes a single straggler.  Here the rows are
sorted globally instead: the range partitioner splits even a single hot group over
many partitions.  Each row's global position is its partition's offset plus its
position inside the partition; a row's rank inside its group is then its global
position minus the group's first position.  Only one number per partition travels
to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def global_rank(df: DataFrame, order_by: Sequence[str], name: str = "global_rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order_by`` order.

    ``order_by`` must order the rows totally (end it with a unique column).  The
    sorted frame is checkpointed to the session's checkpoint folder so that the
    positions cannot change if a task is recomputed after an executor loss.
    """
    spark = df.sparkSession
    tagged = cut_lineage(df.orderBy(*order_by).withColumn("_pos", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_pos", _LOCAL_BITS)).withColumn(
        "_local", F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    counts = sorted((r["_part"], r["n"]) for r in
                    tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((int(part), running))
        running += int(n)
    schema = T.StructType([T.StructField("_part", T.LongType()), T.StructField("_offset", T.LongType())])
    offset_df = spark.createDataFrame(offsets, schema)
    # One row per partition of the sorted frame: small by construction.
    out = tagged.join(F.broadcast(offset_df), "_part", "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_pos", "_part", "_local", "_offset")


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                name: str = "rank") -> DataFrame:
    """Add ``name``: ``row_number()`` within ``partition_by`` groups in ``order_by`` order.

    Equal to the window function, but without sorting any group inside one task.
    ``partition_by + order_by`` must order the rows totally.
    """
    g = global_rank(df, list(partition_by) + list(order_by), "_g")
    keys = [f"_k{i}" for i in range(len(partition_by))]
    starts = g.groupBy(*[F.col(c).alias(k) for c, k in zip(partition_by, keys)]).agg(
        F.min("_g").alias("_start"))
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(partition_by, keys)]
    joined = g.join(starts, cond, "inner")
    return joined.select(*df.columns, (F.col("_g") - F.col("_start") + 1).alias(name))
