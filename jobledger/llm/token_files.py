"""Token ids in Arrow files of equal-length sequences with masks, for random access.

A file holds record batches of two fixed-size lists: ``ids`` and ``mask`` (false where the last
sequence is filled up).  Sequence i is row i % ``BATCH`` of batch i // ``BATCH``, read without
copying when the file is mapped into memory.  The documents follow each other without gaps; a
second small file says where each one starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.llm.storage import keep, locate, new_file, small_batches
from jobledger.llm.tokens import encoder

BATCH = 256
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Writes ids one document after the other as sequences of ``length`` ids."""

    def __init__(self, path: str, length: int, wide: bool):
        system, name = locate(path)
        self.kind = np.dtype("<u4" if wide else "<u2")
        self.length, self.size, self.waiting, self.held = length, 0, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(self.kind), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(name)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.held += len(ids)
        self.size += len(ids)
        if self.held >= BATCH * self.length:
            self._write(full=True)

    def _write(self, full: bool) -> None:
        ids, step = np.concatenate(self.waiting), BATCH * self.length
        end = len(ids) // step * step if full else len(ids)
        for at in range(0, end, step):
            part = ids[at:min(at + step, end)]
            rows = -(-len(part) // self.length)
            filled = np.zeros(rows * self.length, self.kind)
            filled[:len(part)] = part
            mask = np.arange(len(filled)) < len(part)
            self.file.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (filled, mask)],
                schema=self.schema))
        self.waiting, self.held = [ids[end:]], len(ids) - end

    def close(self) -> None:
        if self.held:
            self._write(full=False)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        system, name = locate(path)
        local = system.type_name == "local"
        self.source = pa.memory_map(name) if local else system.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        row = self.file.get_batch(number // BATCH).slice(number % BATCH, 1)
        return (row.column("ids").flatten().to_numpy(),
                row.column("mask").flatten().to_numpy(zero_copy_only=False))

    def ids(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from place ``start`` on, in parts that lie in one batch each."""
        step = BATCH * self.length
        while count:
            batch, at = divmod(start, step)
            part = self.file.get_batch(batch).column("ids").flatten().to_numpy()[at:at + count]
            yield part
            start, count = start + len(part), count - len(part)

    def close(self) -> None:
        self.file = None
        self.source.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts in ascending id order into files below ``folder``; one row per file.

    ``end_id`` follows each document.  Null texts count as empty, null ids come first, and rows
    that repeat an id each count as a document.  The result has ``part`` (files in order),
    ``path``, ``index_path`` and ``n_tokens``, and names only files of tasks that succeeded.
    """
    small_batches(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, index = TaskContext.get().partitionId(), None, []
        wide = max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1).to_pylist())):
                if writer is None:
                    path = new_file(folder, part, ".arrow")
                    writer = SequenceWriter(path, length, wide)
                index.append((doc, writer.size, len(ids) // 4 + 1))
                writer.add(np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
        if writer is None:
            return
        writer.close()
        system, name = locate(path + ".index")
        with system.open_output_stream(name) as sink, pa.ipc.new_file(sink, INDEX) as file:
            file.write_table(pa.table([pa.array(c, pa.int64()) for c in zip(*index)], schema=INDEX))
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "path": [path], "index_path": [path + ".index"], "n_tokens": [writer.size]})

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    # The text breaks ties, so that one repeated id can be dealt over several files.
    ordered = ordered.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    return keep(ordered.mapInArrow(write, "part bigint, path string, index_path string, n_tokens bigint"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of ``files``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it and ``ids_crc32`` is the checksum of its
    ids as little-endian unsigned 32-bit numbers, both taken from the files.
    """
    before = F.coalesce(F.sum("n_tokens").over(  # one row per file
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, index_path, offset in rows.itertuples(index=False):
                system, name = locate(index_path)
                with system.open_input_file(name) as source:
                    index = pa.ipc.open_file(source).read_pandas()
                reader, sums = SequenceReader(path), []
                for start, count in zip(index["start"].tolist(), index["n_tokens"].tolist()):
                    crc = 0
                    for part in reader.ids(start, count):
                        crc = zlib.crc32(part.astype("<u4"), crc)
                    sums.append(crc)
                reader.close()
                yield index.assign(start=index["start"] + offset, ids_crc32=sums)

    placed = files.select("path", "index_path", before.alias("offset"))
    return placed.repartition(max(1, files.count()), "path").mapInPandas(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
