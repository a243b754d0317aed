"""Identifiers and addresses: job UUIDs, derived row ids and object-store paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A job id: 8-4-4-4-12 hexadecimal digits, any case, nothing around it.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

DEFAULT_BUCKET = "ledger-etl-store"


def is_uuid(text: Column) -> Column:
    """True for a well-formed UUID, false otherwise (also for null)."""
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def canonical_uuid(text: Column) -> Column:
    """Lower-case form of a valid UUID, null for anything else."""
    return F.when(is_uuid(text), F.lower(text))


def derived_uuid(*parts: Column) -> Column:
    """A UUID-shaped id hashed from its parts, so that a replay produces the same id."""
    h = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def manifest_address(job_id: Column) -> Column:
    """Object key of a job's manifest."""
    return F.concat(F.lit("jobs/"), job_id, F.lit("/manifest.json"))


def manifest_uri(job_id: Column, bucket: str = DEFAULT_BUCKET) -> Column:
    return F.concat(F.lit(f"s3://{bucket}/"), manifest_address(job_id))


def scratch_uri(job_id: Column, bucket: str = DEFAULT_BUCKET) -> Column:
    return F.concat(F.lit(f"s3://{bucket}/jobs/"), job_id, F.lit("/scratch"))


def task_struct(task_arn: Column, cluster_arn: Column) -> Column:
    """A task id, or null unless both of its parts are present."""
    return F.when(task_arn.isNotNull() & cluster_arn.isNotNull(),
                  F.struct(task_arn.alias("task_arn"), cluster_arn.alias("cluster_arn")))


def normalize_task_id(task_id: Column) -> Column:
    """A stored task id with a missing part reads as no task at all."""
    return task_struct(task_id.getField("task_arn"), task_id.getField("cluster_arn"))
