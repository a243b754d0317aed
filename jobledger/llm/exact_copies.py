"""Exact copies of texts: a Bloom filter finds the few rows that may repeat; only those shuffle.

The first pass notes every text's digest in a filter with two bits per slot: seen once, seen more
than once.  Each core keeps one such filter for all rows it reads, and the filters are then merged
slot by slot.  The second pass tests every row: one whose digest has a slot that was seen only once
is unique for certain and passes straight through; the others are grouped by digest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.llm.storage import keep
from jobledger.llm.words import mix

HASHES = 4
SLOTS_PER_ROW = 8
HOT = 1000
#: Bits of a filter's position inside its segments, the units in which filters are merged.
_SEGMENT = 19
RESULT = ("keep_id", "group_size", "kept", "text_sha256")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A text with A-Z lower-cased and nothing else changed."""
    return F.translate(text, _UPPER, _LOWER)


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def _slots(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """One slot per hash function, each function in its own quarter of the filter."""
    for k in range(HASHES):
        own = mix(values.view(np.uint64) + np.uint64(k + 1)) >> np.uint64(64 - bits + 2)
        yield own.astype(np.int64) + (k << (bits - 2))


class _Filter:
    """Which slots were met, and which of them more than once, a bit each."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.more = np.zeros((2, 1 << (bits - 3)), np.uint8)

    def add(self, values: np.ndarray) -> None:
        for slots in _slots(values, self.bits):
            slots, times = np.unique(slots, return_counts=True)
            at, bit = slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8)
            again = (times > 1) | (self.once[at] & bit > 0)
            np.bitwise_or.at(self.more, at[again], bit[again])
            np.bitwise_or.at(self.once, at, bit)


def repeated_filter(values: DataFrame, bits: int) -> np.ndarray:
    """The slots that more than one row of the bigint column ``value`` met, as packed bits.

    A filter travels once per core, not once per row, and each segment is merged by one task.
    """
    size = 1 << (_SEGMENT - 3)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _Filter(bits)
        for batch in batches:
            own.add(batch.column(0).to_numpy())
        for segment in range(len(own.once) // size):
            part = slice(segment * size, (segment + 1) * size)
            if own.once[part].any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()),
                                                  "once": [own.once[part].tobytes()], "more": [own.more[part].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, *planes in zip(*(c.to_pylist() for c in batch.columns)):
                once, more = (np.frombuffer(p, np.uint8) for p in planes)
                before, again = merged.get(segment, (np.uint8(0), np.uint8(0)))
                merged[segment] = before | once, again | more | (before & once)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(list(merged), pa.int32()),
                                          "more": pa.array([more.tobytes() for _, more in merged.values()], pa.binary())})

    cores = values.sparkSession.sparkContext.defaultParallelism
    noted = values.coalesce(cores).mapInArrow(note, "segment int, once binary, more binary")
    whole = np.zeros(1 << (bits - 3), np.uint8)
    for row in noted.repartition("segment").mapInArrow(merge, "segment int, more binary").toLocalIterator():
        whole[row["segment"] * size:(row["segment"] + 1) * size] = np.frombuffer(row["more"], np.uint8)
    return whole


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (),
                 most_bits: int = 28) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Of equal texts
    the row with the largest id stays (``kept``) and gives all of them their ``keep_id``.  Rows that
    repeat an id count as rows of their own, of which one stays; a null id stays only if no
    other row has the text.  ``carry`` names further columns to return; the others are ignored.

    The filter has about ``SLOTS_PER_ROW`` bits per row, but never more than 2 to the power
    ``most_bits`` (32 MB at 28), which bounds what is broadcast.  Beyond that size more unique rows are
    grouped too, by their digests alone; results stay exact.
    """
    kept_columns = [c for c in dict.fromkeys(carry) if c not in (id_col, *RESULT)]
    signed = keep(docs.select(id_col, *kept_columns, text_digest(F.col(text_col)).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("_row")), "exact-copies")
    value = F.xxhash64("text_sha256")
    total = signed.count()
    bits = min(most_bits, max(_SEGMENT, (SLOTS_PER_ROW * total).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(signed.select(value.alias("value")), bits))

    @F.pandas_udf("boolean")
    def repeats(values: pd.Series) -> pd.Series:
        found = np.ones(len(values), bool)
        for slots in _slots(values.to_numpy(), bits):
            found &= shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0
        return pd.Series(found)

    tested = signed.withColumn("_repeats", repeats(value))
    again = tested.where("_repeats")
    groups = keep(again.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"),
                                                   F.max(F.struct(F.col(id_col).alias("id"), "_row")).alias("_last")), "exact-copies")
    # Fewer than HOT texts can each hold a HOT-th of all rows: these are sent to the rows instead of the rows to them.
    is_hot = F.col("group_size") * HOT > total
    hot = F.broadcast(groups.where(is_hot))
    cold = again.join(hot, "text_sha256", "left_anti").join(groups.where(~is_hot), "text_sha256")
    columns = [id_col, "keep_id", "group_size", "kept", "text_sha256", *kept_columns]
    alone = tested.where("not _repeats").select(
        "*", F.col(id_col).alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
    grouped = again.join(hot, "text_sha256").unionByName(cold).select(
        "*", F.col("_last.id").alias("keep_id"), (F.col("_row") == F.col("_last._row")).alias("kept"))
    return alone.select(columns).union(grouped.select(columns))
