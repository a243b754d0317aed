"""Streams over several files, stopped and resumed, equal their batch forms."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from jobledger.operators import alarms as AL
from jobledger.operators import views as V
from jobledger.sources.ledger import read_table
from jobledger.streaming import current_state as CS
from jobledger.streaming import log_alarms as SA
from tests.conftest import table_dir
from tests.oracle import rows_of


def split_table(base: str, name: str, parts: int, order_by: str | None = None) -> list[str]:
    """Write the table as ``parts`` files (in ``order_by`` order when given); return their paths."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    if order_by:
        table = table.sort_by([(order_by, "descending")])
    folder = tempfile.mkdtemp(prefix=f"split-{name}-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def same(a, b):
    cols = a.columns
    assert rows_of([tuple(r) for r in a.collect()], cols) == rows_of([tuple(r) for r in b.select(*cols).collect()], cols)


def staged(paths, upto):
    """A source folder holding the first ``upto`` files (links, so nothing is copied)."""
    folder = tempfile.mkdtemp(prefix="source-")
    for p in paths[:upto]:
        os.symlink(p, os.path.join(folder, os.path.basename(p)))
    return folder


@pytest.mark.parametrize("tables", ["odd"])
def test_current_state_stream_survives_restart(spark, tables):
    base = table_dir(tables)
    paths = split_table(base, "job_state", 4, order_by="created_at")
    work = tempfile.mkdtemp(prefix="cs-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    source = staged(paths, 2)
    CS.stream_current_state(spark, source, out, ck, max_files=1)
    for p in paths[2:]:
        os.symlink(p, os.path.join(source, os.path.basename(p)))
    CS.stream_current_state(spark, source, out, ck, max_files=1)
    got = CS.read_current_state(spark, out)
    states = read_table(spark, base, "job_state")
    want = V.current_state(states).join(V.completion_ever(states), "job_id").select(
        "job_id", "state", "sent_at", "completed")
    same(got, want)


def test_alarm_stream_keeps_late_lines(spark):
    base = table_dir("odd")
    paths = split_table(base, "service_logs", 3, order_by="ts")
    work = tempfile.mkdtemp(prefix="al-")
    SA.stream_log_alarms(spark, staged(paths, 3), os.path.join(work, "out"), os.path.join(work, "ck"), max_files=1)
    same(SA.read_log_alarms(spark, os.path.join(work, "out")), AL.log_alarms(read_table(spark, base, "service_logs")))
