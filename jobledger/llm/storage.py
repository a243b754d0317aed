"""Files that tasks write and read themselves, in the shared folder of the session.

A task writes under a name of its own attempt and reports it in its result row.  Only
reported files are read, so a task that is run again after a lost executor, or twice at
once, leaves at worst an unused file behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from jobledger.session import run_folder

#: Rows per Arrow batch for whole texts, which can be long.
TEXT_ROWS = "500"


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of few rows, so that long texts fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it, for a URI or a plain local path."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def new_file(folder: str, partition: int, suffix: str) -> str:
    """A name that no other attempt of the task uses; makes the folder if needed."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/part-{partition:06d}-{uuid.uuid4().hex}{suffix}"


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: runs its tasks once, for good."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
