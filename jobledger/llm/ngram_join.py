"""Near-duplicate texts: Jaccard join of word shingles through MinHash LSH with fixed bands.

Each text gets ``TREES`` keys, each made of as many minimum hashes as the recall wanted
allows, ``DEPTH`` at most.  Texts that share a key are candidates, which are then compared by
their exact shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.storage import keep, small_batches
from jobledger.llm.tiles import link_groups, link_summary
from jobledger.llm.words import SHINGLE_WORDS, mix, shingles, word_hashes

TREES, DEPTH = 32, 10
TILE = 512
_FACTORS = (np.random.default_rng(5).integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * 2 + 1)[:, None]


def prefix_length(threshold: float, recall: float) -> int:
    """The longest common start, shortened until pairs at ``threshold`` are found with ``recall``."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - threshold ** length) ** TREES >= recall:
            return length
    return 1


def labels(values: np.ndarray, length: int) -> np.ndarray:
    """Per tree, one 64-bit key for the first ``length`` minimum hashes of a shingle set."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    factors = _FACTORS.reshape(TREES, DEPTH)[:, :length].reshape(-1, 1)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at:at + 512] * factors).min(1), out=least)
    keys = np.zeros(TREES, np.uint64)
    for column in least.reshape(TREES, length).T:
        keys = mix(keys + column + np.uint64(1))
    return keys.view(np.int64)


def _shingle_set(text: str | None, size: int) -> np.ndarray:
    return np.unique(shingles(word_hashes(text), size))


def _overlap(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets."""
    sizes = [len(x) for x in (*left, *right)]
    _, column, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sizes)), sizes), times > 1
    kept = common[column]
    row, column = row[kept], (np.cumsum(common) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), 1024):
        a, b = np.searchsorted(column, [start, start + 1024])
        present = np.zeros((len(sizes), 1024), np.float32)
        present[row[a:b], column[a:b] - start] = 1
        total += present[:len(left)] @ present[len(left):].T
    return total


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995,
                    shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id``, ``n_links`` and ``kept``.

    Two documents are linked when their sets of word shingles have a Jaccard similarity of at
    least ``threshold``.  ``n_links`` counts the other documents linked directly, ``class_id``
    is the smallest id reachable over links and ``kept`` marks the one document per class with
    that id.  Texts with fewer words than a shingle link only to equal ones; null and wordless
    texts link to nothing.  Rows that repeat an id count as one document each and share its
    class; null ids are their own class.  Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    length = prefix_length(threshold, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests, keys = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = _shingle_set(text, shingle_words)
                if doc is not None and len(values):
                    ids.append(doc)
                    digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
                    keys.append(labels(values, length))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "digest", "keys"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = keep(texts.mapInArrow(sign, "id bigint, digest binary, keys array<bigint>"), "near-duplicates")
    # Documents with equal shingle sets go on as one, which stands for all of them.
    equal = keep(signed.groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"),
                                              F.first("keys").alias("keys")), "near-duplicates")
    starts = equal.select("id", F.posexplode("keys").alias("tree", "key"))
    # Trees often gather the same texts: of equal groups, the first is enough.
    groups = (starts.groupBy("tree", "key")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"))
              .where("n > 1").groupBy("n", "who").agg(F.min(F.struct("tree", "key")).alias("at")).select("at.*"))
    members = keep(starts.join(groups, ["tree", "key"]), "near-duplicates")

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["shingles"] = [_shingle_set(text, shingle_words).tobytes() for text in rows["text"]]
            yield rows.drop(columns="text")

    candidates = members.select("id").distinct().join(equal, "id").select("id", "weight", "keys")
    payload = texts.join(candidates, "id").dropDuplicates(["id"]).select("id", "weight", "keys", "text").mapInPandas(
        gather, "id bigint, weight bigint, keys array<bigint>, shingles binary")

    def linked(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        a, b = ([np.frombuffer(x, np.uint64) for x in side["shingles"]] for side in (left, right))
        common = _overlap(a, b)
        sizes = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b])
        near = common >= threshold * (sizes - common) - 1e-6
        one, two = np.stack(left["keys"]), np.stack(right["keys"])
        for tree in range(key[0]):  # an earlier tree has counted these
            near &= one[:, tree, None] != two[:, tree]
        return near

    found = link_summary(link_groups(members, payload, ["tree", "key"], TILE, linked), "near-duplicates")
    of_class = (equal.select("digest", "id", "weight").join(found, "id", "left")
                .select("digest", F.coalesce("component", "id").alias("class_id"),
                        (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    per_doc = signed.select("id", "digest").join(of_class, "digest").drop("digest").dropDuplicates(["id"])
    return (docs.select(F.col(id_col).cast("bigint").alias("_doc")).join(per_doc, F.col("_doc") == F.col("id"), "left")
            .select(F.col("_doc").alias(id_col), F.coalesce("class_id", "_doc").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce(F.col("class_id") == F.col("_doc"), F.lit(True)).alias("kept")))
