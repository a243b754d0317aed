"""Packing of token pieces into sequences of fixed length, with exact fits first.

Only how many pieces there are of each length matters for the plan, so the plan is made from
that short table.  Gaps are first filled exactly: an index of sums finds one, two or three
lengths that add up to the gap, as long as such pieces last.  What remains goes to the fullest
sequence that still has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.llm.storage import keep, small_batches
from jobledger.llm.tokens import encoder


class SumIndex:
    """One to three available lengths that add up to a gap.

    Pairs are filed by their sum, the most plentiful last; a triple is one more length and a
    pair of what it leaves.  Pieces only get fewer, so what has run out is passed over once and
    never looked at again.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = [counts.get(length, 0) for length in range(capacity + 1)]
        self.lengths = [length for length in range(capacity, 0, -1) if self.left[length]]
        self.pairs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        for at, long in enumerate(self.lengths):
            for short in self.lengths[at:]:
                if long + short < capacity:
                    self.pairs[long + short].append((long, short))
        for found in self.pairs:
            found.sort(key=lambda pair: -min(self.left[pair[0]], self.left[pair[1]]))
        self._ahead: dict[int, tuple[tuple[int, ...] | None, Iterator[tuple[int, ...]]]] = {}

    def _combinations(self, gap: int) -> Iterator[tuple[int, ...]]:
        yield (gap,)
        yield from self.pairs[gap]
        for longest in self.lengths:
            for pair in self.pairs[gap - longest] if 0 < gap - longest <= 2 * longest else ():
                if not self.left[longest]:
                    break
                if pair[0] <= longest:
                    yield (longest, *pair)

    def times(self, lengths: tuple[int, ...]) -> int:
        """How many sequences of these lengths the pieces left allow."""
        return min(self.left[x] // lengths.count(x) for x in lengths)

    def fill(self, length: int, gap: int) -> tuple[int, ...] | None:
        """``length`` and what fills the ``gap`` beside it exactly."""
        current, more = self._ahead.get(gap) or (None, self._combinations(gap))
        while current is None or not self.times((length, *current)):
            current = next(more, None)
            if current is None:
                break
        self._ahead[gap] = current, more
        return current and (length, *current)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such sequences); uses every piece once.

    Exact fits of rare lengths can use up the pieces that others need later.  So plans are made
    that hold back up to 0, 1, 2, 4, 8 or all pieces of each length from them, and the shortest
    is taken; of equally short ones, that which holds back least.
    """
    plans = [_plan(counts, capacity, held) for held in (0, 1, 2, 4, 8, max(counts.values(), default=0))]
    return min(plans, key=lambda sequences: sum(times for _, times in sequences))


def _plan(counts: dict[int, int], capacity: int, held: int) -> list[tuple[tuple[int, ...], int]]:
    done = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    rest = {length: min(count, held) for length, count in counts.items() if length < capacity}
    index = SumIndex({length: counts[length] - kept for length, kept in rest.items()}, capacity)
    for length in index.lengths:
        while index.left[length] and (lengths := index.fill(length, capacity - length)):
            times = index.times(lengths)
            for x in lengths:
                index.left[x] -= times
            done.append((lengths, times))
        rest[length] += index.left[length]
        index.left[length] = 0
    return done + _best_fit(rest, capacity)


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Long pieces first, each into the fullest sequence that has room for it."""
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, rest in sorted(counts.items(), reverse=True):
        while rest:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                each = capacity // length
                for full, number in ((each, rest // each), (rest % each, 1)):
                    if full and number:
                        open_by_gap.setdefault(capacity - full * length, []).append(((length,) * full, number))
                break
            lengths, number = open_by_gap[gap].pop()
            times = min(rest, number)
            if number > times:
                open_by_gap[gap].append((lengths, number - times))
            if not open_by_gap[gap]:
                del open_by_gap[gap]
            open_by_gap.setdefault(gap - length, []).append(((*lengths, length), times))
            rest -= times
    return [group for groups in open_by_gap.values() for group in groups]


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place without gaps or overlaps.

    ``length_col`` must be from 1 to ``capacity``; rows with other or null lengths cannot be
    placed and get nulls.  Rows are numbered in short runs and the runs counted per length, so
    no length is gathered in one task.
    """
    place = ["_length", "_part"]
    tagged = keep(pieces.withColumn("_length", F.when(F.col(length_col).between(1, capacity), F.col(length_col)).cast("int"))
                  .withColumn("_row", F.monotonically_increasing_id()), "packing")
    # Runs of a few thousand rows keep each numbering small, also for a length many rows have.
    tagged = tagged.withColumn("_part", F.shiftright("_row", 12))
    counts = tagged.where("_length is not null").groupBy(*place).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(*place, before.alias("_before"))
    totals = {r["_length"]: r["n"] for r in counts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}

    slots, used, sequence = [], dict.fromkeys(totals, 0), 0
    for lengths, times in plan(totals, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    schema = "_length int, _from bigint, _to bigint, _sequence bigint, _offset bigint"
    # The plan has a few rows per length, however many pieces there are.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(slots, schema))
    number = F.row_number().over(Window.partitionBy(*place).orderBy("_row")) - 1
    numbered = tagged.withColumn("_number", number).join(starts, place, "left").withColumn(
        "_rank", F.col("_before") + F.col("_number"))
    fits = (numbered["_length"] == slots["_length"]) & F.col("_rank").between(F.col("_from"), F.col("_to") - 1)
    return numbered.join(slots, fits, "left").select(
        *[numbered[c] for c in pieces.columns if c not in ("sequence_id", "offset")],
        (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"),
        F.col("_offset").alias("offset"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """The token ids of each text and ``end_id``, cut into pieces of at most ``capacity``.

    Only longer documents are cut, and only their first piece can be shorter.  ``piece``
    counts from 0, ``start`` is the number of ids before it, ``ids_crc32`` the checksum of its
    little-endian 32-bit ids and ``ids`` these bytes (null without ``with_ids``).  Null texts
    count as empty and are one piece with the end id.
    """
    small_batches(docs.sparkSession)
    schema = pa.schema([(id_col, pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1).to_pylist())):
                ids += end
                edges = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    part = ids[4 * a:4 * b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows)) or [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(
        cut, f"`{id_col}` bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")
