"""Benchmark items inside documents: MinHash containment search, partitioned by size.

A short item in a long document has a tiny Jaccard similarity with it.  Items are therefore
grouped by size, and documents are cut for each size into overlapping windows of twice that many
shingles: a window that holds an item resembles it.  Windows and items with a common
minimum hash are candidates, and the exact share of the item's shingles in the document decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.storage import keep, small_batches
from jobledger.llm.words import SHINGLE_WORDS, shingles, word_hashes

HASHES = 64
_FACTORS = (np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_FILTER_BITS = 18
#: Characters of benchmark text that are sent to the tasks at once.
BLOCK_CHARS = 16_000_000


class Items:
    """Shingle sets of benchmark items, found by their minimum hashes."""

    def __init__(self, items: list[tuple[int, str | None]], size: int):
        self.ids, self.sets = [], []
        #: Items with fewer words than a shingle, by their number of words: one hash of all words each.
        self.short: dict[int, tuple[list[int], list[int]]] = {}
        for item, text in items:
            words = word_hashes(text)
            if len(words) >= size:
                self.ids.append(item)
                self.sets.append(np.unique(shingles(words, size)))
            elif len(words):
                ids, runs = self.short.setdefault(len(words), ([], []))
                ids.append(item)
                runs.append(shingles(words, size)[0])
        self.size = size
        self.widths: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        widths = np.array([1 << int(len(s) - 1).bit_length() for s in self.sets])
        for width in sorted(set(widths.tolist())):
            members = np.flatnonzero(widths == width)
            values = np.concatenate([(self.sets[i] * _FACTORS).min(1) for i in members])
            owners = np.repeat(members, HASHES)
            order = np.argsort(values, kind="stable")
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[self._short(values)] = True
            self.widths[width] = values[order], owners[order], present

    @staticmethod
    def _short(values: np.ndarray) -> np.ndarray:
        """Some middle bits: minimum hashes differ there."""
        return (values >> np.uint64(20)) & np.uint64((1 << _FILTER_BITS) - 1)

    def _candidates(self, found: np.ndarray) -> set[int]:
        hits: set[int] = set()
        for width, (values, owners, present) in self.widths.items():
            starts = np.arange(0, len(found), width)
            step = max(1, (1 << 14) // width) * width
            least = [np.minimum.reduceat(part * _FACTORS, np.arange(0, len(part), width), axis=1)
                     for part in (found[at:at + step] for at in range(0, len(found), step))]
            blocks = np.concatenate(least, axis=1)
            assert blocks.shape[1] == len(starts)
            windows = np.minimum(blocks[:, :-1], blocks[:, 1:]) if len(starts) > 1 else blocks
            seen = windows[present[self._short(windows)]]
            if len(seen):
                low, high = (np.searchsorted(values, seen, side) for side in ("left", "right"))
                for a, b in {*zip(low[high > low].tolist(), high[high > low].tolist())}:
                    hits.update(owners[a:b].tolist())
        return hits

    def inside(self, text: str | None, threshold: float) -> list[tuple[int, float]]:
        """Items of which the text holds at least ``threshold``, and how much it holds."""
        words = word_hashes(text)
        runs = [(item, 1.0) for length, (ids, values) in self.short.items() if len(words) >= length
                for item in np.array(ids)[np.isin(values, shingles(words, length))].tolist()]
        return runs + (self._long_inside(words, threshold) if len(words) >= self.size else [])

    def _long_inside(self, words: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        found = shingles(words, self.size)
        hits = self._candidates(found)
        if not hits:
            return []
        whole = np.unique(found)
        shares = [(self.ids[i], float(np.isin(self.sets[i], whole, assume_unique=True).mean())) for i in sorted(hits)]
        return [(item, share) for item, share in shares if share >= threshold - 1e-12]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                         shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of document and benchmark item: ``id_col``, ``item_col`` and ``containment``.

    ``containment`` is the share of the item's distinct word shingles that the whole document
    holds, at least ``threshold``.  An item with fewer words than a shingle is found where all its words stand
    in a row.  Wordless items, null texts and null ids match nothing.  A benchmark of any size is worked
    off in blocks that fit in a task's memory, one after the other; each block reads the documents once and
    needs no shuffle.
    """
    small_batches(docs.sparkSession)
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).alias("text")).dropna()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).dropna()

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Items([tuple(r) for r in rows], shingle_words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(doc, *hit) for doc, text in zip(*(c.to_pylist() for c in batch.columns))
                         for hit in shared.value.inside(text, threshold)]
                columns = list(zip(*found)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    [id_col, item_col, "containment"])

        found = texts.mapInArrow(run, f"`{id_col}` bigint, `{item_col}` bigint, containment double")
        if blocks > 1:  # so that only one block is in memory at a time
            found = keep(found, "benchmark-items")
            shared.destroy()
        return found

    return reduce(DataFrame.union, [search(block) for block in range(blocks)])
