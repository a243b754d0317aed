"""The status monitor and the overdue timers on small hand-built inputs (all values made up)."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from jobledger.operators.views import job_view
from jobledger.sources.ledger import SCHEMAS
from jobledger.streaming import overdue as OV
from tests.ledger_builder import jid, job, payload, state

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def write_rows(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def message(job_n, status=None, exit_code=None, minute=0):
    c = {"lastStatus": status} if status else {"exitCode": exit_code}
    env = [{"name": "IMPORT_ID", "value": jid(job_n)}, {"name": "PARAMS_FILE", "value": "s3://b/m.json"}]
    updated = (T0 + timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return json.dumps({"detail": {"taskArn": f"task-{job_n}", "clusterArn": "cluster", "updatedAt": updated,
                                  "containers": [c], "overrides": {"containerOverrides": [{"environment": env}]}}})


def overdue_input(spark):
    """A made-up state log: two jobs overdue, two settled in time, one that moves the watermark on."""
    rows = [
        state(1, "SUBMITTED", 0), state(1, "RUNNING", 1),
        state(2, "SUBMITTED", 0), state(2, "RUNNING", 1), state(2, "SUCCEEDED", 60),
        state(3, "UPLOADING", 0),
        state(4, "UPLOADING", 0), state(4, "NOT_PROCESSING", 10),
        state(5, "AVAILABLE", 14 * 60),
    ]
    source = tempfile.mkdtemp(prefix="states-")
    spark.createDataFrame([r for r in rows if r[1] != jid(5)], SCHEMAS["job_state"]).coalesce(1).write.parquet(
        os.path.join(source, "a"))
    spark.createDataFrame([r for r in rows if r[1] == jid(5)], SCHEMAS["job_state"]).coalesce(1).write.parquet(
        os.path.join(source, "b"))
    return source


def run_overdue(spark, source, **options):
    work = tempfile.mkdtemp(prefix="overdue-")
    out = "file://" + os.path.join(work, "out")
    OV.stream_overdue(spark, os.path.join(source, "*"), out, os.path.join(work, "ck"), lateness="10 minutes", **options)
    return sorted((r.job_id, r.state) for r in OV.read_overdue(spark, out).collect())


@pytest.mark.parametrize("max_files", [1, None])
def test_overdue_timers(spark, max_files):
    found = run_overdue(spark, overdue_input(spark), max_files=max_files)
    assert found == [(jid(1), "RUNNING"), (jid(3), "UPLOADING")]


@pytest.mark.parametrize("max_files", [1, None])
def test_overdue_timers_flag_jobs_first_seen_late(spark, max_files):
    """The log's newest rows come first; job 3 appears only after the clock has passed its time."""
    source = tempfile.mkdtemp(prefix="states-")
    parts = [[state(5, "AVAILABLE", 14 * 60)], [state(1, "SUBMITTED", 0), state(1, "RUNNING", 1)],
             [state(3, "UPLOADING", 0)], [state(1, "SUCCEEDED", 15 * 60), state(3, "SUBMITTED", -5)]]
    for name, rows in zip("abcd", parts):
        spark.createDataFrame(rows, SCHEMAS["job_state"]).coalesce(1).write.parquet(os.path.join(source, name))
    found = run_overdue(spark, source, max_files=max_files)
    assert (jid(3), "UPLOADING") in found and len(found) == len(set(found))
    # Read at once, job 1 has long ended; read file by file, it was overdue for a while.
    assert found == [(jid(1), "RUNNING")] * (max_files == 1) + [(jid(3), "UPLOADING")]


def test_batches_of_a_missing_table_read_as_empty(spark):
    folder = "file://" + tempfile.mkdtemp(prefix="streams-")
    assert OV.read_overdue(spark, folder).isEmpty()
