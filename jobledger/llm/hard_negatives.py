"""Hard negatives: vectors of another label that an anchor scores almost as high as its positives.

Candidates are dealt into blocks, and each block becomes a cover tree.  An extra coordinate gives all
its vectors the same norm, so near vectors are those with large inner products.  A node's covering
radius bounds the scores of everything below it.  The search opens the most promising nodes first,
skips those whose bounds lie outside the wanted window of scores, and scores the leaves exactly.
"""

from __future__ import annotations

import io
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.llm.storage import keep

BLOCK, ANCHORS = 4096, 4096
LEAF = 16
_TREE = ("ids", "labels", "vectors", "centre", "radius", "least", "most", "first", "last", "leaf")


def _cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Members of balls around centres that are more than ``radius`` apart; each list starts with its centre."""
    lengths = (points * points).sum(1)
    left, balls = np.arange(len(points)), []
    while len(left):
        few = left[:256]
        gaps = lengths[few, None] + lengths[few] - 2 * points[few] @ points[few].T
        free, centres = np.ones(len(few), bool), []
        for i in range(len(few)):
            if free[i]:
                centres.append(i)
                free[i + 1:] &= gaps[i, i + 1:] > radius * radius
        chosen = few[centres]
        gaps = lengths[left, None] + lengths[chosen] - 2 * points[left] @ points[chosen].T
        nearest = gaps.argmin(1)
        inside = gaps[np.arange(len(left)), nearest] <= radius * radius
        place = np.searchsorted(left, chosen)
        inside[place], nearest[place] = True, np.arange(len(chosen))
        order = np.argsort(nearest[inside], kind="stable")
        members = left[inside][order]
        for centre, ball in zip(chosen, np.split(members, np.cumsum(np.bincount(nearest[inside], minlength=len(chosen)))[:-1])):
            balls.append(np.concatenate(([centre], ball[ball != centre])))
        left = left[~inside]
    return balls


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree as flat arrays; the children of a node, or the rows of a leaf, are ``first`` to ``last``."""
    norms = (vectors * vectors).sum(1)
    top = norms.max()
    points = np.column_stack([vectors, np.sqrt(top - norms)])
    slack = np.sqrt(top) * 1e-7  # rounding of the extra coordinate
    nodes, rows, at = [np.arange(len(points))], [], 0
    centre, radius, first, last, leaf = [], [], [], [], []
    while at < len(nodes):
        members = nodes[at]
        reach = 0.0
        if len(members) > 1:
            reach = float(np.sqrt(((points[members] - points[members[0]]) ** 2).sum(1).max()))
        leaf.append(len(members) <= LEAF or reach <= slack)
        if leaf[-1]:
            first.append(len(rows))
            rows.extend(members.tolist())
            last.append(len(rows))
        else:
            first.append(len(nodes))
            nodes.extend(members[ball] for ball in _cover(points[members], reach / 2))
            last.append(len(nodes))
        centre.append(members[0])
        radius.append(reach + slack if reach else 0.0)
        at += 1
    label_range = [(labels[m].min(), labels[m].max()) if len(m) > 1 else (labels[m[0]],) * 2 for m in nodes]
    place = np.empty(len(rows), np.int64)
    place[rows] = np.arange(len(rows))
    return dict(zip(_TREE, (ids[rows], labels[rows], vectors[rows], place[centre], np.array(radius), *np.array(label_range).T,
                            np.array(first), np.array(last), np.array(leaf))))


def _spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search(tree: dict[str, np.ndarray], anchor: int, label: int, vector: np.ndarray, windows: np.ndarray,
           same_label: bool, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per window (lowest and highest score) the ``k`` best ids and scores, ties by smaller id."""
    length = np.sqrt(vector @ vector)
    low, high = windows.T.astype(np.float64)
    need = low.copy()  # what a row must score to change a window's result
    nodes = np.zeros(1, np.int64)
    scores = tree["vectors"][tree["centre"][nodes]] @ vector
    ids, found, width = np.empty(0, np.int64), np.empty(0), 32
    while len(nodes):
        margin = length * tree["radius"][nodes]
        useful = ((scores + margin)[:, None] >= need) & ((scores - margin)[:, None] <= high)
        least, most = tree["least"][nodes], tree["most"][nodes]
        labelled = (least <= label) & (label <= most) if same_label else (least != label) | (most != label)
        useful = useful.any(1) & labelled
        nodes, scores, margin = nodes[useful], scores[useful], margin[useful]
        if not len(nodes):
            break
        best = np.argpartition(-(scores + margin), width)[:width] if len(nodes) > width else np.arange(len(nodes))
        width *= 2
        opened = nodes[best]
        nodes, scores = np.delete(nodes, best), np.delete(scores, best)
        is_leaf = tree["leaf"][opened]
        rows = _spans(tree["first"][opened[is_leaf]], tree["last"][opened[is_leaf]])
        rows = rows[((tree["labels"][rows] == label) == same_label) & (tree["ids"][rows] != anchor)]
        ids = np.append(ids, tree["ids"][rows])
        found = np.append(found, tree["vectors"][rows] @ vector)
        inner = opened[~is_leaf]
        if len(inner):
            children = _spans(tree["first"][inner], tree["last"][inner])
            nodes = np.append(nodes, children)
            scores = np.append(scores, tree["vectors"][tree["centre"][children]] @ vector)
        for w in range(len(low)):
            inside = found[(found >= low[w]) & (found <= high[w])]
            if len(inside) >= k:
                need[w] = np.partition(inside, -k)[-k]
    result = []
    for w in range(len(low)):
        inside = np.flatnonzero((found >= low[w]) & (found <= high[w]))
        inside = inside[np.lexsort((ids[inside], -found[inside]))[:k]]
        result.append((ids[inside], found[inside]))
    return result


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    tree = build_tree(rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["v"]).astype(np.float64))
    file = io.BytesIO()
    np.savez(file, **tree)
    return pd.DataFrame({"dims": rows["dims"].iloc[:1], "block": rows["block"].iloc[:1], "tree": [file.getvalue()]})


def _look_up(trees: pd.DataFrame, anchors: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """Each anchor against one block's tree, for all its windows at once."""
    parts = [pd.DataFrame({"anchor": [], "of": [], "id": [], "score": []}, dtype="int64")]
    if len(trees) and len(anchors):
        tree = dict(np.load(io.BytesIO(trees["tree"].iloc[0])))
        for anchor, label, vector, of, low, high in anchors[["id", "label", "v", "of", "low", "high"]].itertuples(index=False):
            best = search(tree, anchor, label, np.asarray(vector, np.float64), np.column_stack([low, high]), same_label, k)
            parts += [pd.DataFrame({"anchor": anchor, "of": positive, "id": ids, "score": scores.astype(np.int64)})
                      for positive, (ids, scores) in zip(of, best) if len(ids)]
    return pd.concat(parts)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   window: tuple[int, int] = (80, 100), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest negatives of each anchor and positive, ranked from 1.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    Components become ``floor(scale * x)``, so scores (inner products) are whole numbers, exact up to 2
    to the power 53.  Higher scores come first, then smaller ids.  An anchor's positives are its first
    ``positives`` other vectors of the same label; a negative has another label and scores between the two
    percentages ``window`` of the positive's score.  Vectors are only compared with those of equal length.
    Rows with a null id or label, or a vector that is null, empty or holds null or non-finite components, take
    no part; equal rows count once.  Anchors without positives, and positives without negatives, give no row.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    v = F.col(vector_col).cast(kind)
    sound = (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), v.alias("v"),
                            F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
             .where("id is not null and label is not null and size(v) > 0 and "
                    "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = keep(sound.select("id", "label", whole.alias("v"), F.size("v").alias("dims"), "anchor").distinct(), "hard-negatives")
    blocks = 1 + rows.count() // BLOCK
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    trees = keep(dealt.groupBy("dims", "block").applyInPandas(_plant, "dims int, block int, tree binary"), "hard-negatives")

    anchors = rows.where("anchor").drop("anchor")
    groups = 1 + anchors.count() // ANCHORS
    tiles = trees.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("dims", "block", "group")

    def best(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best rows of each anchor and window over all blocks; ``asked`` adds ``of``, ``low`` and ``high``."""
        spread = (asked.withColumn("group", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("dims", "block", "group"))
        found = tiles.cogroup(spread).applyInPandas(partial(_look_up, same_label=same_label, k=k),
                                                    "anchor bigint, of bigint, id bigint, score bigint")
        order = Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    any_score = {"of": F.array(F.lit(0).cast("bigint")), "low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    near = keep(best(anchors.withColumns(any_score), True, positives)
                .select("anchor", F.col("id").alias("positive"), "score"), "hard-negatives")
    low, high = (F.col("score") * percent for percent in window)
    bounds = near.where(low <= high).groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        F.col("positive").alias("of"), F.ceil(low / 100).cast("double").alias("low"), F.floor(high / 100).cast("double").alias("high"))).alias("w"))
    asked = anchors.join(bounds, "id").select("id", "label", "v", "dims", "w.of", "w.low", "w.high")
    hard = best(asked, False, negatives)
    return hard.join(near.withColumnRenamed("score", "positive_score"),
                     (hard["anchor"] == near["anchor"]) & (hard["of"] == near["positive"])).select(
        hard["anchor"].alias("anchor_id"), F.col("of").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
