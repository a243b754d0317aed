"""Keyset cursors for paging a package's jobs.

A cursor names the first job of a page: standard padded base64 of
``job:{id}:{epoch millis of created_at}``.  It is about 72 characters, below the
76-character line length at which base64 would insert a break.
"""

from __future__ import annotations

import base64
import binascii
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CURSOR_TEXT = re.compile(r"^job:([0-9a-fA-F-]{36}):(-?[0-9]+)$")


def parse_cursor(cursor: str) -> tuple[str, int]:
    """Decode a cursor parameter into ``(job id, created millis)``; malformed ones raise."""
    try:
        text = base64.b64decode(cursor.encode("ascii"), validate=True).decode("utf-8")
    except (binascii.Error, UnicodeError, ValueError) as exc:
        raise ValueError(f"malformed cursor: {cursor!r}") from exc
    match = _CURSOR_TEXT.match(text)
    if not match:
        raise ValueError(f"malformed cursor: {cursor!r}")
    return match.group(1), int(match.group(2))


def encode_cursor(job_id: Column, created_millis: Column) -> Column:
    text = F.concat(F.lit("job:"), job_id, F.lit(":"), created_millis.cast("string"))
    return F.base64(F.encode(text, "UTF-8"))


def decode_cursor(cursor: Column) -> Column:
    """``struct(id, millis)`` of a cursor, null when it is malformed."""
    text = F.decode(F.try_to_binary(cursor, F.lit("base64")), "UTF-8")
    ok = text.rlike(r"\Ajob:[0-9a-fA-F-]{36}:-?[0-9]+\z")
    parts = F.split(text, ":")
    return F.when(ok, F.struct(F.get(parts, 1).alias("id"),
                               F.get(parts, 2).cast("bigint").alias("millis")))
