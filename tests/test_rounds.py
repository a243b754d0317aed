"""Composite jobs: a dispatch round, a watchdog sweep, and the command line."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from jobledger.plans import launch, scheduling
from jobledger.plans.catalog import JOBS
from tests.conftest import table_dir


def test_dispatch_round_covers_the_selection(spark):
    base = table_dir("sf0.01")
    round_rows = launch.dispatch_round(spark, base)
    selected = scheduling.fair_share(spark, base)
    assert sorted(r.job_id for r in round_rows.collect()) == sorted(r.id for r in selected.collect())
    bad = round_rows.where(F.col("manifest").isNull() & F.col("error").isNull())
    assert bad.count() == 0
    assert round_rows.where(F.size("variables") != 6).count() == 0


def test_catalog_names_every_job():
    assert len(JOBS) == 84 and all(callable(f) for f in JOBS.values())


def test_command_line_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    ck = tempfile.mkdtemp(prefix="cli-ck-")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-m", "jobledger", "state_counts", table_dir("odd"), out,
                           "--master", "local[2]", "--checkpoint-dir", ck], env=env, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr.decode()[-2000:]
    assert spark.read.parquet(out).count() > 0
