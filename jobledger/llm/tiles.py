"""All pairs inside groups of any size, as tiles of bounded size that report links, not pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.components import components
from jobledger.llm.storage import keep

LINKS = "id bigint, n_links bigint, root bigint"
_NONE = np.iinfo(np.int64).max


def link_groups(members: DataFrame, payload: DataFrame, keys: list[str], size: int,
                linked: Callable[[tuple, pd.DataFrame, pd.DataFrame], np.ndarray]) -> DataFrame:
    """Compare each pair of ``members`` that share ``keys``, in tiles of ``size`` by ``size`` rows.

    ``members`` has ``keys`` and ``id``; ``payload`` has one row per ``id`` with its
    ``weight`` (how many equal inputs it stands for) and what ``linked(key, left, right)``
    needs to return a boolean matrix over two lists of rows.  The result has, per tile and
    linked row, ``id``, ``n_links`` (weighted) and ``root``, the smallest id it hangs together
    with in the tile: enough to count links and to connect groups, while pairs never leave
    the task.  A group larger than ``size`` is dealt over many tiles, so no task holds more
    than two lists of about ``size`` rows.
    """
    counts = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    dealt = (members.join(counts, keys)
             .withColumn("_parts", F.ceil(F.col("_n") / size).cast("int"))
             .withColumn("_part", F.pmod(F.xxhash64("id"), F.col("_parts")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .withColumn("_row", F.least("_part", "_other")).withColumn("_column", F.greatest("_part", "_other"))
             .drop("_n", "_parts", "_other").join(payload, "id"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        if key[-2] == key[-1]:
            matrix = linked(key[:-2], rows, rows)
            np.fill_diagonal(matrix, False)
            at = np.flatnonzero(matrix.any(1))
            return _summary(rows.iloc[at], matrix[np.ix_(at, at)])
        first = (rows["_part"] == key[-2]).to_numpy()
        left, right = rows[first].reset_index(drop=True), rows[~first].reset_index(drop=True)
        if not len(left) or not len(right):
            return _summary(rows[:0], np.zeros((0, 0), bool))
        matrix = linked(key[:-2], left, right)
        above, beside = np.flatnonzero(matrix.any(1)), np.flatnonzero(matrix.any(0))
        matrix, n = matrix[np.ix_(above, beside)], len(above)
        whole = np.zeros((n + len(beside),) * 2, bool)
        whole[:n, n:], whole[n:, :n] = matrix, matrix.T
        return _summary(pd.concat([left.iloc[above], right.iloc[beside]]), whole)

    return dealt.groupBy(*keys, "_row", "_column").applyInPandas(compare, LINKS)


def _summary(rows: pd.DataFrame, matrix: np.ndarray) -> pd.DataFrame:
    """Weighted links of each row, all of them linked, and the smallest id it is connected with."""
    ids, weights = rows["id"].to_numpy(), rows["weight"].to_numpy()
    root, counts, before = ids.copy(), np.zeros(len(ids), np.int64), None
    for at in range(0, len(ids), 256):
        counts[at:at + 256] = (matrix[at:at + 256] * weights).sum(1)
    while before is None or (root != before).any():
        before = root.copy()
        for at in range(0, len(ids), 256):
            part = slice(at, at + 256)
            root[part] = np.minimum(root[part], np.where(matrix[part], root, _NONE).min(1, initial=_NONE))
    return pd.DataFrame({"id": ids, "n_links": counts, "root": root})


def link_summary(links: DataFrame, job: str) -> DataFrame:
    """``id``, ``n_links`` and ``component`` (smallest id reachable) of every linked row."""
    links = keep(links, job)
    groups = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")), job)
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return counts.join(groups.withColumnRenamed("node", "id"), "id")
