"""The payload JSON: its typed schema and the columns derived from it.

Payloads are stored as JSON text.  ``from_json`` with a fixed schema parses each text
once into a struct; a field of the wrong type reads as null instead of failing the
row.  ``channels`` is read as raw JSON text because only its presence and its being a
list matter (a list, even empty, marks an append payload).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("packageId", T.LongType()),
    T.StructField("datasetId", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("encryptionKey", T.StringType()),
    T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("size", T.LongType()),
    T.StructField("assetDirectory", T.StringType()),
    T.StructField("fileType", T.StringType()),
    T.StructField("packageType", T.StringType()),
    T.StructField("channels", T.StringType()),
    T.StructField("sourcePackageId", T.LongType()),
    T.StructField("sourcePackageType", T.StringType()),
])

# Payload kinds, and the kinds each manifest route accepts.
KINDS = ("upload", "workflow", "append", "export")
LAUNCH_KINDS = ("workflow", "export", "append")
UPLOAD_KINDS = ("upload",)


def parse(payload: Column) -> Column:
    """The payload text as a struct of ``PAYLOAD_SCHEMA``."""
    return F.from_json(payload, PAYLOAD_SCHEMA)


def _channels(payload: Column, parsed: Column) -> Column:
    """The payload's ``channels`` list, null for any other value.

    As raw text a list looks like a text value that spells one, so what looks like a list is
    parsed again as a list, which a text value is not.
    """
    return F.when(parsed.getField("channels").startswith("["),
                  F.from_json(payload, "channels array<string>").getField("channels"))


def channels_is_list(payload: Column, parsed: Column) -> Column:
    """True when the payload carries a ``channels`` list (empty or not): an append."""
    return _channels(payload, parsed).isNotNull()


def channels_count(payload: Column, parsed: Column) -> Column:
    return F.size(_channels(payload, parsed))
