"""Merkle manifest of a table: one tree per group of records and one over the groups.

Records are leaves in the order of a column.  On every level each node asks for its siblings by
their computed places (index XOR 1 in a binary tree, the other slots of its run otherwise) in an
equijoin of the nodes with themselves; then the nodes in slot 0 emit the parents.  A record's path
of siblings is enough to recompute the root from the record alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions.ranking import global_rank, rank_within
from jobledger.llm.storage import keep

PATH = "array<struct<before string, after string>>"


def record_hash(values: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) of a record: each value as its byte count, ``:`` and text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """``nodes`` with the digests of their run's other nodes, joined: ``before`` and ``after`` them."""
    # Runs are small and many, so that a tree with most of the nodes spreads over all tasks.  All joins and
    # the grouping reuse this one partitioning, so slots are compared as a condition, not as a key.
    nodes = (nodes.withColumn("run", F.floor(F.col("index") / arity)).withColumn("slot", (F.col("index") % arity).cast("int"))
             .repartition("tree", "run"))
    place = F.col("own").bitwiseXOR(F.lit(1)) if arity == 2 else (F.col("own") + F.col("shift")) % arity
    asked = (nodes.select("tree", "run", F.col("slot").alias("own"), F.explode(F.sequence(F.lit(1), F.lit(arity - 1))).alias("shift"))
             .select("tree", "run", "own", place.alias("place")))
    found = asked.alias("a").join(nodes.select("tree", "run", "slot", "digest").alias("b"), F.expr(
        "a.tree = b.tree and a.run = b.run and a.place - b.slot = 0")).select("a.*", "slot", "digest")
    lists = found.groupBy("tree", "run", "own").agg(F.sort_array(F.collect_list(F.struct("slot", "digest"))).alias("others"))
    nodes = nodes.alias("a").join(lists.alias("b"), F.expr(
        "a.tree = b.tree and a.run = b.run and a.slot - b.own = 0"), "left").select("a.*", "others")

    def joined(side: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(side, lambda x: x["digest"]), ""), F.lit(""))

    return (nodes.withColumn("before", joined(F.filter("others", lambda x: x["slot"] < F.col("slot"))))
            .withColumn("after", joined(F.filter("others", lambda x: x["slot"] > F.col("slot"))))
            .drop("others"))


def _climb(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Every level of nodes with their siblings, from ``nodes`` up to the roots.

    ``nodes`` has ``tree``, ``index`` from 0, ``total`` (the tree's nodes on this level), ``digest`` and
    any further columns.  A tree's last single node is its root.
    """
    levels, most = [], nodes.agg(F.max("total")).first()[0] or 0
    while True:
        levels.append(keep(_with_siblings(nodes, arity), "merkle"))
        if most <= 1:
            return levels
        most = -(-most // arity)
        nodes = levels[-1].where("slot = 0 and total > 1").select(
            "tree", F.col("run").alias("index"), F.ceil(F.col("total") / arity).alias("total"),
            _digest("before", "digest", "after").alias("digest"))


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [level.where("total = 1").select("tree", "digest") for level in levels])


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest level's nodes with ``path``: siblings from their own level up, then the path in ``tops``.

    ``tops`` has each tree's ``tree``, ``subroot`` and ``path`` from there on.
    """
    above = None
    for level in reversed(levels):
        columns = [c for c in level.columns if c not in ("run", "slot", "before", "after")]
        nodes = level.where("total = 1").join(tops, "tree").select(*columns, "subroot", "path")
        if above is not None:
            parents = above.select("tree", F.col("index").alias("run"), "subroot", F.col("path").alias("_above"))
            path = F.concat(F.array(F.struct("before", "after")), "_above").alias("path")
            nodes = nodes.union(level.where("total > 1").join(parents, ["tree", "run"]).select(*columns, "subroot", path))
        above = nodes
    return above


def merkle_manifest(records: DataFrame, columns: Sequence[str], group_col: str, order_col: str, arity: int = 16,
                    carry: Sequence[str] | None = None) -> DataFrame:
    """One row per record: the ``carry`` columns, ``leaf``, ``subroot``, ``root`` and ``path``.

    A leaf is the ``record_hash`` of ``columns``.  Leaves ascend by ``order_col`` (nulls first, ties by leaf)
    within ``group_col``; while a group has several nodes, each run of ``arity`` becomes their digest.  The
    groups' subroots, ordered by group (null first, bytewise), give the root in the same way.  ``path`` lists,
    from leaf to root, the joined digests ``before`` and ``after`` the record's node in its run.  ``carry``
    is ``order_col`` alone unless given and must not name a result column; other columns are ignored.
    Repeated records are leaves of their own.  An empty table has no rows and no root.
    """
    carry = [order_col] if carry is None else list(carry)
    leaves = keep(records.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"), F.col(order_col).alias("order"),
        record_hash([F.col(c) for c in columns]).alias("digest"), F.struct(*carry).alias("record")), "merkle")
    totals = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("total"))
    ranked = rank_within(leaves, ["tree"], ["order", "digest"], "place").join(totals, "tree").select(
        "tree", (F.col("place") - 1).alias("index"), "total", "digest", "record")
    levels = _climb(ranked, arity)

    subroots = _roots(levels)
    count = subroots.count()
    forest = _climb(global_rank(subroots, ["tree"], "place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("index"), F.lit(count).cast("bigint").alias("total"), "digest",
        F.col("tree").alias("group")), arity)
    root = _roots(forest).select("tree", F.col("digest").alias("subroot"), F.array().cast(PATH).alias("path"))
    tops = keep(_descend(forest, root).select(F.col("group").alias("tree"), F.struct(
        F.col("digest").alias("subroot"), F.col("subroot").alias("root")).alias("subroot"), "path"), "merkle")
    return _descend(levels, tops).select("record.*", F.col("digest").alias("leaf"), "subroot.subroot", "subroot.root", "path")


def sibling_digests(path: Column) -> Column:
    """All siblings of a path as one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), "")


def check_records(manifest: DataFrame, leaf: Column) -> DataFrame:
    """``manifest`` with ``folded_root``, recomputed from ``leaf`` and the path, and ``verified``.

    ``leaf`` is the ``record_hash`` of what a record holds now; ``verified`` is false if it has changed.
    """
    folded = F.aggregate("path", leaf, lambda node, x: _digest(x["before"], node, x["after"]))
    return manifest.withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root"))
