"""Running totals and neighbouring rows that stay distributed when one group holds many rows.

A window over ``partitionBy(key)`` sorts each group inside one task.  Here the rows are sorted globally, so
a large group spreads over many partitions; windows run inside each partition's share of a group,
and one summary row per share carries totals and neighbours across the partition borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.session import cut_lineage


def running(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sums: Sequence[str] = (), maxima: Sequence[str] = (),
            following: Sequence[str] = (), preceding: Sequence[str] = ()) -> DataFrame:
    """``df`` with running values per ``keys`` group in ``order_by`` order, which must be total.

    Each column of ``sums`` and ``maxima`` is replaced by its sum or maximum up to and with the row (nulls are
    passed over).  ``following`` and ``preceding`` columns are added as ``next_<name>`` and ``previous_<name>``: the
    value in the group's next or previous row, null at its end or start.  Keys must not be null.
    """
    share = ["_part", *keys]
    rows = cut_lineage(df.orderBy(*keys, *order_by).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy(*share).orderBy(*order_by)
    place = F.struct(*order_by)
    edges = rows.groupBy(*share).agg(
        *[F.sum(c).alias(f"_sum_{c}") for c in sums], *[F.max(c).alias(f"_max_{c}") for c in maxima],
        *([F.min(F.struct(place.alias("_place"), *following)).alias("_first")] if following else []),
        *([F.max(F.struct(place.alias("_place"), *preceding)).alias("_last")] if preceding else []), F.count(F.lit(1)).alias("_size"))
    # At most one row per partition and group.
    across = Window.partitionBy(*keys).orderBy("_part")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.select(
        *[F.col(k).alias(f"_of_{k}") for k in share], F.col("_size").alias("_rows"),
        *[F.sum(f"_sum_{c}").over(before).alias(f"_sum_{c}") for c in sums],
        *[F.max(f"_max_{c}").over(before).alias(f"_max_{c}") for c in maxima],
        *[F.lead(f"_first.{c}").over(across).alias(f"_next_{c}") for c in following],
        *[F.lag(f"_last.{c}").over(across).alias(f"_previous_{c}") for c in preceding])
    here = rows.select(
        "*", *[F.sum(c).over(inside).alias(f"_own_{c}") for c in sums], *[F.max(c).over(inside).alias(f"_own_{c}") for c in maxima],
        F.row_number().over(inside).alias("_row"),
        *[F.lead(c).over(inside).alias(f"_lead_{c}") for c in following], *[F.lag(c).over(inside).alias(f"_lag_{c}") for c in preceding])
    joined = here.join(edges, [here[k] == edges[f"_of_{k}"] for k in share])
    total = {c: F.coalesce(F.col(f"_own_{c}") + F.col(f"_sum_{c}"), f"_own_{c}", f"_sum_{c}") for c in sums}
    total |= {c: F.greatest(f"_own_{c}", f"_max_{c}") for c in maxima}
    return joined.select(
        *[total.get(c, F.col(c)).alias(c) for c in df.columns],
        *[F.when(F.col("_row") < F.col("_rows"), F.col(f"_lead_{c}")).otherwise(F.col(f"_next_{c}")).alias(f"next_{c}") for c in following],
        *[F.when(F.col("_row") > 1, F.col(f"_lag_{c}")).otherwise(F.col(f"_previous_{c}")).alias(f"previous_{c}") for c in preceding])
