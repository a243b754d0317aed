"""Writing a ledger in a layout that lets scans skip data.

The service relied on database indexes; Parquet relies on file and row-group
statistics instead.  ``write_ledger`` lays the tables out so that common filters
prune:

* ``jobs`` is partitioned by ``completed`` (open-job queries read one folder) and
  range-partitioned by ``id``;
* ``job_state`` is range-partitioned and sorted by ``job_id`` so a job's rows sit in
  few row groups and a filter or semi-join on job ids skips the rest;
* ``payloads`` is range-partitioned and sorted by ``package_id`` so a package's jobs
  (paging, package states) are read from few row groups;
* the small tables are written as they are.

Range partitioning samples the keys, so even a key holding a large share of the rows
is spread over several files.  ``sources.ledger.read_table`` reads the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_ledger(ledger: dict[str, DataFrame], path: str, files_per_table: int | None = None) -> None:
    """Write the ledger tables under ``path`` (``<table>.parquet`` folders, a new location)."""
    def target(name: str) -> str:
        return os.path.join(path, f"{name}.parquet")

    n = files_per_table
    jobs = ledger["jobs"]
    (jobs.repartitionByRange(*([n] if n else []), "id").sortWithinPartitions("id")
     .write.mode("errorifexists").partitionBy("completed").parquet(target("jobs")))
    states = ledger["job_state"]
    (states.repartitionByRange(*([n] if n else []), "job_id", "sent_at")
     .sortWithinPartitions("job_id", "sent_at").write.mode("errorifexists").parquet(target("job_state")))
    payloads = ledger["payloads"]
    (payloads.repartitionByRange(*([n] if n else []), "package_id", "id")
     .sortWithinPartitions("package_id", "id").write.mode("errorifexists").parquet(target("payloads")))
    for name, df in ledger.items():
        if name not in ("jobs", "job_state", "payloads"):
            df.write.mode("errorifexists").parquet(target(name))

