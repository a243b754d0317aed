"""Session settings the ledger jobs rely on.

All ledger times are UTC instants, so the session time zone is pinned to UTC.  Adaptive
execution is left on so that joins against small derived tables (quotas, rule lists,
per-organization counts) become broadcast joins only once their real size is known,
and skewed organizations or jobs are split by the skew-join rule.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session and return it."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "jobledger",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the ledger settings.

    ``checkpoint_dir`` must be a folder every executor can reach (a shared file
    system or object store); it backs ``DataFrame.checkpoint`` and the streaming
    jobs' state.  Leave it ``None`` when the cluster already sets
    ``spark.checkpoint.dir``.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if master:
        builder = builder.master(master)
    for key, value in RUNTIME_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and streaming checkpoints live under it.  The setting is read from
    the session and never invented here, because a machine-local folder would not
    survive the loss of an executor on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return the checkpointed frame.

    Used where a frame is read by several branches of a job, or where its rows must
    not change if a task is recomputed after an executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "jobledger", job, uuid.uuid4().hex)
