"""Payload parsing, package states and keyset paging of a package's jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions.cursor import encode_cursor, parse_cursor
from jobledger.functions.exprs import with_evaluated_once
from jobledger.functions.payloads import channels_count, channels_is_list, parse
from jobledger.functions.ranking import rank_within
from jobledger.functions.states import inferred_package_state
from jobledger.operators.views import state_rollup, states_of

MAX_PAGE_SIZE = 1000


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Each payload's JSON expanded into typed columns, with the append flag."""
    p = with_evaluated_once(payloads.select("id", "kind", "package_id", "payload"), parse(F.col("payload")), "j")
    return p.select(
        "id", "kind",
        F.coalesce("package_id", "j.packageId").alias("package_id"),
        F.col("j.datasetId").alias("dataset_id"),
        F.col("j.userId").alias("user_id"),
        F.col("j.encryptionKey").alias("encryption_key"),
        F.col("j.files").alias("files"),
        F.col("j.size").alias("size"),
        F.col("j.assetDirectory").alias("asset_directory"),
        F.col("j.fileType").alias("file_type"),
        F.col("j.packageType").alias("package_type"),
        F.col("j.sourcePackageId").alias("source_package_id"),
        F.col("j.sourcePackageType").alias("source_package_type"),
        channels_is_list(F.col("payload"), F.col("j")).alias("is_append"),
        channels_count(F.col("payload"), F.col("j")).alias("n_channels"),
    )


def package_id_drift(payloads: DataFrame) -> DataFrame:
    """Payloads whose stored package column disagrees with the JSON packageId."""
    p = payloads.select("id", "kind", "package_id",
                        F.get_json_object("payload", "$.packageId").try_cast("bigint").alias("json_package_id"))
    return p.where(~F.col("package_id").eqNullSafe(F.col("json_package_id")))


def package_states(jobs: DataFrame, states: DataFrame, payloads: DataFrame) -> DataFrame:
    """Inferred state of every package from its latest non-append job.

    Per (organization, dataset, package) the job whose state row arrived last wins
    (ties to the greater job id); its current state, by event time, is mapped to a
    package state.  Everything is a grouped aggregation, so a busy package is
    combined map-side instead of being sorted in one task.
    """
    roll = state_rollup(states).select("job_id", "state", "last_arrival")
    p = (with_evaluated_once(payloads.where(F.col("package_id").isNotNull()).select(
            F.col("id").alias("pid"), "package_id", "payload"), parse(F.col("payload")), "j")
         .where(F.col("j.channels").isNull())
         .select("pid", "package_id", F.col("j.datasetId").alias("dataset_id")))
    j = jobs.select("id", "payload_id", "organization_id")
    cand = (j.join(p, j["payload_id"] == p["pid"], "inner")
            .join(roll, j["id"] == roll["job_id"], "inner"))
    best = cand.groupBy("organization_id", "dataset_id", "package_id").agg(
        F.max(F.struct("last_arrival", "job_id", "state")).alias("b"))
    return best.select("organization_id", "dataset_id", "package_id",
                       F.col("b.job_id").alias("job_id"), F.col("b.state").alias("state"),
                       inferred_package_state(F.col("b.state")).alias("package_state"))


def _package_jobs(jobs: DataFrame, states: DataFrame, payloads: DataFrame,
                  package_id: int | None = None) -> DataFrame:
    p = payloads.where(F.col("package_id").isNotNull())
    if package_id is not None:
        p = p.where(F.col("package_id") == F.lit(package_id))
    p = p.select(F.col("id").alias("pid"), "package_id")
    j = jobs.select("id", "organization_id", "user_id", "payload_id", "created_at")
    j = j.join(p, j["payload_id"] == p["pid"], "inner")
    if package_id is not None:
        states = states_of(states, j)
    roll = state_rollup(states).select("job_id", "state")
    return j.join(roll, j["id"] == roll["job_id"], "inner").withColumn("millis", F.unix_millis("created_at"))


def page_jobs(jobs: DataFrame, states: DataFrame, payloads: DataFrame, package_id: int,
              size: int = 100, cursor: str | tuple[str, int] | None = None) -> DataFrame:
    """One keyset page of a package's jobs in (created millis, id) order.

    ``size + 1`` rows are read; the extra row, when present, becomes the inclusive
    cursor of the next page.  ``cursor`` is an encoded cursor or a decoded
    ``(id, millis)`` pair; a malformed one raises ``ValueError``.
    """
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"page size must be within 1..{MAX_PAGE_SIZE}")
    if isinstance(cursor, str):
        cursor = parse_cursor(cursor)
    cand = _package_jobs(jobs, states, payloads, package_id)
    if cursor is not None:
        cid, cms = cursor
        cand = cand.where((F.col("millis") > cms) | ((F.col("millis") == cms) & (F.col("id") >= cid)))
    head = cand.orderBy("millis", "id").limit(size + 1)
    w = Window.orderBy("millis", "id")
    ranked = head.withColumn("position", F.row_number().over(w))
    nxt = F.max(F.when(F.col("position") == size + 1, encode_cursor(F.col("id"), F.col("millis")))).over(
        Window.partitionBy())
    return (ranked.withColumn("next_cursor", nxt).where(F.col("position") <= size)
            .select("position", "id", "organization_id", "user_id", "payload_id", "state", "created_at",
                    "next_cursor"))


def package_job_pages(jobs: DataFrame, states: DataFrame, payloads: DataFrame, size: int = 100) -> DataFrame:
    """Every job of every package with its page number and the cursor opening that page.

    Ranks are computed with a global sort rather than a window per package, so a
    package holding a large share of all jobs is split over many tasks.
    """
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"page size must be within 1..{MAX_PAGE_SIZE}")
    cand = _package_jobs(jobs, states, payloads).select("package_id", F.col("id").alias("job_id"), "millis")
    ranked = rank_within(cand, ["package_id"], ["millis", "job_id"], "rank")
    ranked = ranked.withColumn("page", ((F.col("rank") - 1) / size).cast("int") + 1)
    firsts = (ranked.where(((F.col("rank") - 1) % size == 0) & (F.col("page") > 1))
              .select("package_id", "page", encode_cursor(F.col("job_id"), F.col("millis")).alias("page_cursor")))
    return (ranked.join(firsts, ["package_id", "page"], "left")
            .select("package_id", "job_id", F.col("rank").cast("int").alias("rank"), "page", "page_cursor"))
