"""Manifest storage: one JSON manifest per job, stored as JSON lines.

A manifest's address is ``jobs/{job id}/manifest.json``.  Writing one object per job
would create millions of small files, so manifests are written as JSON lines in
ordinary part files, and each line starts with the address of its manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.functions.exprs import one_json_object, with_evaluated_once
from jobledger.functions.ids import manifest_address

MANIFEST_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("importId", T.StringType()),
    T.StructField("organizationId", T.LongType()),
    T.StructField("content", T.StringType()),
])


def write_manifests(manifests: DataFrame, path: str) -> None:
    """Store ``address`` and ``manifest`` as JSON lines, one each, under ``path`` (a new folder)."""
    # Inside JSON strings line breaks are escaped, so the raw ones only lay the text out.
    line = F.regexp_replace("manifest", r"[\r\n]+", " ")
    address = F.regexp_replace(F.to_json(F.struct("address")), r"\}$", ",")
    manifests.select(F.concat(address, F.regexp_replace(line, r"^\s*\{", "")).alias("value")).write.mode("errorifexists").text(path)


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """Read stored manifest lines back as rows; undecodable lines carry an ``error``.

    A line decodes when it is a JSON object with ``importId``, ``organizationId``,
    ``type`` and ``content``; otherwise every column but ``error`` is null.
    """
    lines = spark.read.text(path)
    m = one_json_object(F.col("value"), MANIFEST_SCHEMA)
    parsed = with_evaluated_once(lines, m, "m")
    ok = (F.col("m.type").isNotNull() & F.col("m.importId").isNotNull()
          & F.col("m.organizationId").isNotNull() & F.col("m.content").isNotNull()
          & F.ltrim(F.col("m.content")).startswith("{"))
    return parsed.select(
        F.when(ok, F.col("m.importId")).alias("job_id"),
        F.when(ok, F.col("m.organizationId")).alias("organization_id"),
        F.when(ok, F.col("m.type")).alias("kind"),
        F.when(ok, F.get_json_object(F.col("m.content"), "$.packageId").try_cast("bigint")).alias("package_id"),
        F.when(ok, manifest_address(F.col("m.importId"))).alias("address"),
        F.when(~ok, F.lit("undecodable manifest")).alias("error"),
    )
