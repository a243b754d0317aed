"""Typed scans of the ledger tables and the raw inputs that feed them.

Every table is read with an explicit schema, and Parquet only decodes the columns a job
selects (column pruning) and the row groups its filters allow (pushdown).  A validated
read first compares the stored schemas with the declared ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobledger.functions.ids import normalize_task_id
from jobledger.functions.states import STATES

TASK_ID = T.StructType([
    T.StructField("task_arn", T.StringType()),
    T.StructField("cluster_arn", T.StringType()),
])

NAME_VALUE = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "jobs": T.StructType([
        T.StructField("id", T.StringType(), False),
        T.StructField("payload_id", T.LongType(), False),
        T.StructField("organization_id", T.LongType(), False),
        T.StructField("user_id", T.LongType()),
        T.StructField("completed", T.BooleanType(), False),
        T.StructField("task_id", TASK_ID),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
    ]),
    "job_state": T.StructType([
        T.StructField("id", T.StringType(), False),
        T.StructField("job_id", T.StringType(), False),
        T.StructField("state", T.StringType(), False),
        T.StructField("sent_at", T.TimestampType(), False),
        T.StructField("created_at", T.TimestampType(), False),
    ]),
    "payloads": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("payload", T.StringType(), False),
        T.StructField("package_id", T.LongType()),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("updated_at", T.TimestampType(), False),
    ]),
    "organization_quota": T.StructType([
        T.StructField("organization_id", T.LongType(), False),
        T.StructField("slots_allowed", T.IntegerType(), False),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "packages": T.StructType([
        T.StructField("package_id", T.LongType(), False),
        T.StructField("organization_id", T.LongType(), False),
        T.StructField("dataset_id", T.LongType(), False),
    ]),
    "raw_events": T.StructType([
        T.StructField("message_id", T.StringType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]),
    "tasks": T.StructType([
        T.StructField("task_arn", T.StringType()),
        T.StructField("cluster_arn", T.StringType()),
        T.StructField("started_by", T.StringType(), False),
        T.StructField("desired_status", T.StringType(), False),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("environments", T.ArrayType(T.ArrayType(NAME_VALUE)), False),
    ]),
    "launch_attempts": T.StructType([
        T.StructField("job_id", T.StringType(), False),
        T.StructField("attempt", T.IntegerType(), False),
        T.StructField("outcome", T.StringType(), False),
        T.StructField("task_arn", T.StringType()),
        T.StructField("cluster_arn", T.StringType()),
        T.StructField("sent_at", T.TimestampType(), False),
    ]),
    "job_requests": T.StructType([
        T.StructField("seq", T.LongType(), False),
        T.StructField("job_id", T.StringType(), False),
        T.StructField("organization_id", T.LongType(), False),
        T.StructField("payload_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("payload", T.StringType(), False),
    ]),
    "upload_results": T.StructType([
        T.StructField("seq", T.LongType(), False),
        T.StructField("job_id", T.StringType(), False),
        T.StructField("is_success", T.BooleanType(), False),
    ]),
    "quota_changes": T.StructType([
        T.StructField("seq", T.LongType(), False),
        T.StructField("organization_id", T.LongType(), False),
        T.StructField("slots_allowed", T.IntegerType(), False),
    ]),
    "stored_manifests": T.StructType([
        T.StructField("address", T.StringType(), False),
        T.StructField("stored_at", T.TimestampType(), False),
        T.StructField("manifest", T.StringType(), False),
    ]),
    "service_logs": T.StructType([
        T.StructField("ts", T.TimestampType(), False),
        T.StructField("message", T.StringType(), False),
    ]),
}

LEDGER_TABLES = ("jobs", "job_state", "payloads", "organization_quota")


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under a ledger folder (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (a file, or a folder that may be partitioned)."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base, name)).select(*schema.fieldNames())


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer than four partitions for each core of the cluster.

    Raw message bodies are parsed as JSON, the most expensive step of the status
    pipeline.  A small or unsplittable file arrives as one partition and would be
    parsed by one core; it is redistributed first.  Bodies take ten times their stored size in
    memory, hence several partitions for each core.  Inputs that already have enough are left as they are.
    """
    enough = 4 * df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < enough:
        return df.repartition(enough)
    return df


def read_raw_events(spark: SparkSession, base: str) -> DataFrame:
    """Raw task messages, spread over the cluster for parsing."""
    return spread(read_table(spark, base, "raw_events"))


def normalize_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs with a half-filled task id read as having no task."""
    return jobs.withColumn("task_id", normalize_task_id(F.col("task_id")))


def invalid_states(states: DataFrame) -> DataFrame:
    """State rows whose state is not one of the eleven names, compared exactly."""
    return states.where(~F.coalesce(F.col("state").isin(*STATES), F.lit(False)))


def check_states(states: DataFrame) -> None:
    """Fail when the state log holds a state name outside the vocabulary."""
    bad = invalid_states(states).select("state").limit(5).collect()
    if bad:
        raise ValueError(f"job_state holds unknown state names: {[r.state for r in bad]}")


def check_types(spark: SparkSession, base: str, name: str) -> None:
    """Fail when the stored table lacks a declared column or has it in another type.

    Reads the schemas of all files, in Spark tasks, but none of their rows.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(table_path(base, name)).schema
    types = {f.name: f.dataType.simpleString() for f in stored}
    wrong = [f"{f.name} is {types.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
             for f in SCHEMAS[name] if types.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{name}: " + "; ".join(wrong))


def read_ledger(spark: SparkSession, base: str, validate: bool = True) -> dict[str, DataFrame]:
    """Typed scans of the four ledger tables, with task ids normalized.

    With ``validate`` the stored types and the state names are checked first; the latter
    check reads only the ``state`` column and stops at the first few offenders.
    """
    if validate:
        for name in LEDGER_TABLES:
            check_types(spark, base, name)
    ledger = {name: read_table(spark, base, name) for name in LEDGER_TABLES}
    ledger["jobs"] = normalize_jobs(ledger["jobs"])
    if validate:
        check_states(ledger["job_state"])
    return ledger
