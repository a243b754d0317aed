"""Typed scans and manifest storage (all rows made up for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from jobledger.operators.launch import export_manifests
from jobledger.sources.ledger import SCHEMAS, read_ledger
from jobledger.sources.manifests import read_manifests, write_manifests
from tests.ledger_builder import jid, job, payload, state


def write_ledger_files(spark, states):
    base = tempfile.mkdtemp(prefix="ledger-")
    rows = {"jobs": [job(1, task=("arn", None))], "job_state": states, "payloads": [payload(1, package=3)],
            "organization_quota": [(1, 5, None)]}
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_scan_normalizes_task_ids_and_rejects_unknown_states(spark):
    base = write_ledger_files(spark, [state(1, "RUNNING", 1)])
    jobs = read_ledger(spark, base)["jobs"].collect()
    assert jobs[0].task_id is None
    bad = write_ledger_files(spark, [state(1, "RUNNING", 1), state(1, "running ", 2)])
    with pytest.raises(ValueError):
        read_ledger(spark, bad)


@pytest.mark.parametrize("change, message", [("cast(id as string) id", "id is string"), ("id", "kind is missing")])
def test_a_validated_read_rejects_other_types_and_missing_columns(spark, change, message):
    base = write_ledger_files(spark, [state(1, "RUNNING", 1)])
    stored = spark.read.parquet(os.path.join(base, "payloads.parquet"))
    rest = ["kind", "payload", "package_id", "created_at", "updated_at"][message.startswith("kind"):]
    other = tempfile.mkdtemp(prefix="ledger-")
    for name in SCHEMAS:
        if os.path.isdir(os.path.join(base, f"{name}.parquet")) and name != "payloads":
            os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(other, f"{name}.parquet"))
    stored.selectExpr(change, *rest).write.parquet(os.path.join(other, "payloads.parquet"))
    with pytest.raises(ValueError, match=message):
        read_ledger(spark, other)


def test_manifests_round_trip_and_flag_broken_lines(spark):
    base = write_ledger_files(spark, [state(1, "RUNNING", 1)])
    ledger = read_ledger(spark, base)
    exported = export_manifests(ledger["jobs"], ledger["payloads"])
    folder = os.path.join(tempfile.mkdtemp(prefix="manifests-"), "m")
    write_manifests(exported, folder)
    with open(os.path.join(folder, "part-broken.txt"), "w") as handle:
        handle.write('{"type": "workflow", "importId": "x"\n[1, 2]\n')
    stored = [json.loads(r.value)["address"] for r in spark.read.text(folder).where("value like '%}'").collect()]
    assert stored == [f"jobs/{jid(1)}/manifest.json"]
    rows = read_manifests(spark, folder).collect()
    good = [r for r in rows if r.error is None]
    assert [(r.job_id, r.organization_id, r.kind, r.package_id, r.address) for r in good] == [
        (jid(1), 1, "workflow", 3, f"jobs/{jid(1)}/manifest.json")]
    broken = [r for r in rows if r.error is not None]
    assert len(broken) == 2 and all(r.job_id is None and r.kind is None for r in broken)
