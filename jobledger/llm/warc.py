"""Web archives of Zstandard-compressed WARC records with a shared dictionary.

A ``.warc.zst`` file starts with a skippable frame that holds the dictionary, followed by one
compressed frame per record, so a reader can start at any record and a damaged one costs only
itself.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.llm.storage import keep, locate, new_file, small_batches

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
_CHUNK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int, url: str | None, payload: bytes, original: int | None) -> bytes:
    """One WARC record; ``original`` is the page that a revisit record points to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(text: bytes, first: bytes) -> dict[str, str]:
    start, *lines = text.split(b"\r\n")
    if not start.startswith(first):
        raise ValueError(f"expected {first.decode()}, found {start[:20]!r}")
    pairs = [line.decode().partition(":") for line in lines]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` if a header, length or digest is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head, b"WARC/1.")
    size = int(headers.get("content-length", "-1"))
    if not gap or size < 0 or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("the block's length differs from Content-Length")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_headers(http, b"HTTP/").get("content-length", "-1"))
    kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and (length != len(payload) or digest != _payload_digest(payload)):
        raise ValueError("the payload differs from its length or digest")
    if kind not in ("response", "revisit") or (kind == "revisit") != ("warc-refers-to" in headers):
        raise ValueError(f"unexpected record type {kind}")
    page, original = (int(x.strip("<>").rpartition(":")[2]) if x else None
                      for x in (headers.get("warc-record-id"), headers.get("warc-refers-to")))
    return {"page_id": page, "payload_bytes": length, "payload_digest": digest, "record_type": kind,
            "refers_to": original, "url": headers.get("warc-target-uri"),
            "payload": payload if kind == "response" else None}


def read_frames(source: BinaryIO) -> Iterator[bytes | None]:
    """Each record of an archive, decompressed with the dictionary from its leading frame.

    A damaged record gives None (several in a row give one), and reading goes on at the next frame.
    """
    held = source.read(8)
    dictionary = None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_FRAME:
        raw = source.read(struct.unpack("<I", held[4:])[0])
        if raw.startswith(ZSTD_MAGIC):  # it may be compressed itself
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, held = zstandard.ZstdCompressionDict(raw), b""
    decompressor, lost = zstandard.ZstdDecompressor(dict_data=dictionary), False
    while held := held or source.read(_CHUNK):
        frame, read, parts = decompressor.decompressobj(), [], []
        try:
            while held and not frame.eof:
                read.append(held)
                parts.append(frame.decompress(held))
                held = frame.unused_data if frame.eof else source.read(_CHUNK)
        except zstandard.ZstdError:
            pass
        if frame.eof:
            lost = False
            yield b"".join(parts)
            continue
        if not lost:
            yield None
        lost, held = True, b"".join(read)[1:]
        while (start := held.find(ZSTD_MAGIC)) < 0 and (more := source.read(_CHUNK)):
            held = held[-len(ZSTD_MAGIC) + 1:] + more
        held = held[start:] if start >= 0 else b""


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on a task's first records; few or tiny ones serve as they are."""
    try:
        return zstandard.train_dictionary(1 << 15, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.train_dictionary(1 << 10, [b"WARC/1.1 HTTP/1.1 200 OK %d" % i * 9 for i in range(99)], k=64, d=8)


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, samples: int = 100, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per page below ``folder``; returns one row per archive with its ``path``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the largest id
    is stored as a response and the others as revisits of it, without the payload.  Null
    payloads count as empty.  Rows that repeat the largest id are all responses; rows with a null
    id are left out.
    """
    small_batches(pages.sparkSession)
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("page"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    originals = (rows.where(F.octet_length("payload") >= revisit_from).groupBy("digest")
                 .agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    linked = rows.join(originals, "digest", "left").select(
        "page", "url", "payload", F.when(F.col("original") != F.col("page"), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink = compress = None
        for batch in batches:
            records = [_record(page, url, payload.encode(), original)
                       for page, url, payload, original in zip(*(c.to_pylist() for c in batch.columns))]
            if sink is None and records:
                path = new_file(folder, TaskContext.get().partitionId(), ".warc.zst")
                system, name = locate(path)
                sink = system.open_output_stream(name, compression=None)
                dictionary = _dictionary([r[:_CHUNK] for r in records[:samples]])
                raw = dictionary.as_bytes()
                sink.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
                compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
            for record in records:
                sink.write(compress(record))
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return keep(linked.mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in ``path``.

    ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) describe the full payload, also for
    revisits, which have a null ``payload`` and name their response's page in ``refers_to``.  A
    record that breaks the format has an ``error`` and nulls instead.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload", "error"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string()]

    def parsed(record: bytes | None) -> dict:
        if record is None:
            return {"error": "damaged record"}
        try:
            return parse_record(record)
        except ValueError as problem:
            return {"error": str(problem)}

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], k) for c, k in zip(columns, kinds)], columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = locate(path)
                rows: list[dict] = []
                with system.open_input_stream(name, compression=None) as source:
                    try:
                        for record in read_frames(source):
                            rows.append(parsed(record))
                            if len(rows) == 500:
                                yield batch_of(rows)
                                rows = []
                    except (ValueError, zstandard.ZstdError) as problem:
                        rows.append({"error": f"unreadable dictionary: {problem}"})
                yield batch_of(rows)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
              "url string, payload binary, error string")
