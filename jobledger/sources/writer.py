"""Writing ledger results: every run writes to a new folder, never over its inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobledger.session import run_folder


def write_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> str:
    """Write ``tables`` as ``<folder>/<name>.parquet`` under a fresh run folder; return the folder.

    The folder lies under the session's checkpoint root, which a cluster points at
    shared storage, so the written tables outlive any executor.
    """
    folder = run_folder(spark, job)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
