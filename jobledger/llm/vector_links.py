"""Near-duplicate vectors by a subspace pigeonhole join.

For unit vectors, a cosine of at least c means a squared distance of at most 2 - 2c.  Rotated
vectors are cut into blocks; if every block were farther apart than its share of that
distance, so would be the whole.  A linked pair is therefore close in at least one block,
where a grid over the block's first coordinates brings it together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.storage import keep
from jobledger.llm.tiles import link_groups, link_summary

BLOCKS, TILE, STRIP = 4, 8192, 512


@lru_cache(maxsize=4)
def _rotation(dims: int) -> np.ndarray:
    """A fixed random rotation: spreads differences evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(9).normal(size=(dims, dims)))[0]


def _rotated(vectors: pd.Series) -> np.ndarray:
    values = np.stack(vectors).astype(np.float64)
    values /= np.abs(values).max(1, keepdims=True)  # keeps tiny and huge vectors in range
    return values / np.linalg.norm(values, axis=1, keepdims=True) @ _rotation(values.shape[1])


def _edges(dims: int) -> np.ndarray:
    return np.linspace(0, dims, min(BLOCKS, dims) + 1).astype(int)


def near_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal length with a cosine of at least ``threshold`` (double precision) are
    linked.  ``n_links`` counts other vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the vector with that id.  Vectors that
    are null, empty, zero or hold null or non-finite components link with nothing; so do null
    ids.  Other columns are ignored.
    """
    limit = 2 - 2 * threshold
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    given = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast(kind).alias("v"))
    sound = given.where("id is not null and size(v) > 0 and exists(v, x -> x <> 0) and "
                        "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    # Equal vectors go on as one, which stands for all of them.
    equal = keep(sound.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), "near-vectors")

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for dims, same in rows.groupby(rows["v"].map(len)):
                values, edges = _rotated(same["v"]), _edges(dims)
                for block, (a, b) in enumerate(zip(edges, edges[1:])):
                    width = np.sqrt(limit * (b - a) / dims) * (1 + 1e-9) + 1e-9
                    x = np.floor(values[:, a] / width).astype(int)
                    y = np.floor(values[:, min(a + 1, b - 1)] / width).astype(int)
                    for dx, dy in ((0, 0), (0, 1), (1, 0), (1, 1)):  # a pair meets in its lower cell
                        yield pd.DataFrame({"dims": dims, "block": block, "x": x - dx, "y": y - dy, "id": same["id"]})

    members = keep(equal.select("id", "v").mapInPandas(cells, "dims int, block int, x int, y int, id bigint"),
                   "near-vectors")

    def linked(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        dims, block, *cell = key
        one, two, edges = _rotated(left["v"]), _rotated(right["v"]), _edges(dims)
        budgets = limit * np.diff(edges) / dims + 1e-9
        a, b = edges[block], edges[block + 1]
        p, q = one[:, a:b].astype(np.float32), two[:, a:b].astype(np.float32)
        # |p - q|^2 <= budget, with the lengths of q as one more column of the product.
        p_more = np.column_stack([p, np.ones(len(p), np.float32)])
        q_more = np.column_stack([q, -(q * q).sum(1) / 2])
        least = ((p * p).sum(1) - np.float32(budgets[block] + 1e-5)) / 2
        hits = []
        for top in range(0, len(p), STRIP):
            first = top if left is right else 0  # one list against itself: half of it is enough
            close = p_more[top:top + STRIP] @ q_more[first:].T >= least[top:top + STRIP, None]
            row, column = np.divmod(np.flatnonzero(close), close.shape[1])
            hits.append((row + top, column + first))
        rows, columns = (np.concatenate(x) for x in zip(*hits))
        width = np.sqrt(limit * (b - a) / dims) * (1 + 1e-9) + 1e-9
        near = np.zeros((len(p), len(q)), bool)
        raw = [np.stack(side["v"]).astype(np.float64) for side in (left, right)]
        raw = [v / np.abs(v).max(1, keepdims=True) for v in raw]
        norms = [np.linalg.norm(v, axis=1) for v in raw]
        for at in range(0, len(rows), 1 << 15):
            i, j = rows[at:at + (1 << 15)], columns[at:at + (1 << 15)]
            parts = np.add.reduceat((one[i] - two[j]) ** 2, edges[:-1], axis=1)
            ok = np.argmax(parts <= budgets, axis=1) == block  # the first close block counts the pair
            ok &= parts[:, block] <= budgets[block]
            for axis, at_cell in zip((a, min(a + 1, b - 1)), cell):
                ok &= np.minimum(np.floor(one[i, axis] / width), np.floor(two[j, axis] / width)) == at_cell
            cosine = np.einsum("ij,ij->i", raw[0][i], raw[1][j]) / (norms[0][i] * norms[1][j])
            ok &= cosine >= threshold
            near[i[ok], j[ok]] = True
            if left is right:
                near[j[ok], i[ok]] = True
        return near

    found = link_summary(link_groups(members, equal, ["dims", "block", "x", "y"], TILE, linked), "near-vectors")
    of_class = (equal.join(found, "id", "left")
                .select("v", F.coalesce("component", "id").alias("component_id"),
                        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    per_id = sound.join(of_class, "v").drop("v").dropDuplicates(["id"])
    return (given.select(F.col("id").alias("_vec")).join(per_id, F.col("_vec") == F.col("id"), "left")
            .select(F.col("_vec").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "_vec").alias("component_id"),
                    F.coalesce(F.col("component_id") == F.col("_vec"), F.lit(True)).alias("kept")))
