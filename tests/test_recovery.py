"""Rebuilding a lost ledger from small made-up manifests, launches and messages."""

from __future__ import annotations

import json

from jobledger.operators import recovery as RC
from jobledger.sources.ledger import SCHEMAS
from tests.ledger_builder import jid, ts
from tests.test_outcomes import RAW, message


def manifest(n, minute, org=1, filed=None, **content):
    body = {"type": "workflow", "importId": jid(n), "organizationId": org, "content": {"packageId": n, "userId": 5, **content}}
    return (f"jobs/{jid(filed or n)}/manifest.json", ts(minute), json.dumps(body))


def test_ledger_is_rebuilt_and_the_rest_set_aside(spark):
    stored = spark.createDataFrame([
        manifest(1, 0), manifest(1, 5, org=2), (f"jobs/{jid(1)}/manifest.json", ts(9), '{"type": "workf'),  # cut off
        manifest(2, 0), manifest(3, 0, filed=4)], SCHEMAS["stored_manifests"])
    attempts = spark.createDataFrame([(jid(1), 1, "accepted", "t", "c", ts(10)), (jid(7), 1, "accepted", "t", "c", ts(10))], SCHEMAS["launch_attempts"])
    raw = spark.createDataFrame([message(1, 1, 20, 0), message(2, 1, 20, 0, arrived=30), message(3, 8, 20, 0)], RAW)
    tables = RC.rebuild_ledger(stored, attempts, raw)
    report = RC.recovery_report(tables["jobs"], tables["payloads"], tables["job_state"])
    assert {r.job_id: (r.organization_id, r.package_id, r.state_rows, r.state, r.completed) for r in report.collect()} == {
        jid(1): (2, 1, 2, "SUCCEEDED", True), jid(2): (1, 2, 0, None, False)}
    assert tables["unreadable_manifests"].count() == 2
    assert {r.job_id for r in tables["unknown_events"].collect()} == {jid(7), jid(8)}
    job = tables["jobs"].where(f"id = '{jid(1)}'").first()
    assert job.task_id.task_arn == "t" and job.submitted_at is not None and job.updated_at > job.created_at
