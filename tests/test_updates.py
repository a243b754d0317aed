"""Ledger updates: intake, event application, upload completion, quotas and payloads.

Request ids and payloads below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from jobledger.operators import launch as LA
from jobledger.sources.ledger import SCHEMAS
from tests.ledger_builder import jid, job, ledger, payload, state, ts

AS_OF = datetime(2024, 3, 29, tzinfo=timezone.utc)


def requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["job_requests"])


def events(spark, rows):
    cols = ["message_id", "received_at", "job_id", "state", "sent_at", "task_arn", "cluster_arn"]
    return spark.createDataFrame(rows, cols)


def test_launch_outcomes(spark):
    t = datetime(2024, 3, 2, tzinfo=timezone.utc)
    rows = [(jid(1), 1, "rejected", None, None, t), (jid(1), 2, "accepted", "task", "cluster", t),
            (jid(2), 1, "rejected", None, None, t), (jid(2), 1, "rejected", None, None, t),
            (jid(3), 1, "rejected", None, None, t), (jid(3), 2, "rejected", None, None, t),
            (jid(4), 1, "manifest_error", None, None, t), (jid(5), 1, "accepted", "task", None, t)]
    attempts = spark.createDataFrame(rows, SCHEMAS["launch_attempts"])
    out = {r.job_id: (r.state, r.attempt) for r in LA.launch_outcomes(attempts, 2).collect()}
    assert out == {jid(1): ("SUBMITTED", 2), jid(3): ("FAILED", 2), jid(4): ("FAILED", 1), jid(5): ("FAILED", 1)}


def test_manifests_by_route(spark):
    lg = ledger(spark, jobs=[job(1, org=4), job(2, org=4), job(3, org=4, payload_id=99)],
                payloads=[payload(1, kind="append", package=5, channels=[]), payload(2, kind="upload", package=6)])
    jobs = lg["jobs"].select("id", "organization_id", "payload_id")
    launch = {r.job_id: r for r in LA.build_manifests(jobs, lg["payloads"], "launch").collect()}
    m = json.loads(launch[jid(1)].manifest)
    assert (m["type"], m["importId"], m["organizationId"]) == ("append", jid(1), 4)
    assert m["content"]["channels"] == [] and m["content"]["packageId"] == 5
    assert launch[jid(2)].manifest is None and launch[jid(2)].error is not None
    assert launch[jid(3)].manifest is None and launch[jid(3)].error is not None
    upload = {r.job_id: r for r in LA.build_manifests(jobs, lg["payloads"], "upload").collect()}
    assert json.loads(upload[jid(2)].manifest)["type"] == "upload" and upload[jid(1)].manifest is None
    assert upload[jid(2)].uri == f"s3://ledger-etl-store/jobs/{jid(2)}/manifest.json"


def test_launch_spec_variables_in_order(spark):
    sel = spark.createDataFrame([(jid(1), 7)], "id string, payload_id long")
    row = LA.launch_specs(sel, "bucket-x", "env-y").first()
    assert [v.name for v in row.variables] == ["IMPORT_ID", "PAYLOAD_ID", "WORKING_DIR", "PARAMS_FILE",
                                               "MANIFEST_KEY", "ENVIRONMENT"]
    assert [v.value for v in row.variables][1:] == ["7", f"s3://bucket-x/jobs/{jid(1)}/scratch",
                                                    f"s3://bucket-x/jobs/{jid(1)}/manifest.json",
                                                    f"jobs/{jid(1)}/manifest.json", "env-y"]


def test_replayed_launch_log_adds_no_states(spark):
    lg = ledger(spark, jobs=[job(1), job(2)], states=[state(1, "AVAILABLE", 1), state(2, "AVAILABLE", 1)])
    log = spark.createDataFrame([(jid(1), 1, "accepted", "t", "c", ts(5)), (jid(2), 1, "manifest_error", None, None, ts(6))],
                                SCHEMAS["launch_attempts"])
    first = LA.record_launches(lg["jobs"], lg["job_state"], LA.launch_outcomes(log), AS_OF)["new_states"]
    assert sorted((r.job_id, r.state) for r in first.collect()) == [(jid(1), "SUBMITTED"), (jid(2), "FAILED")]
    grown = lg["job_state"].unionByName(first)
    assert LA.record_launches(lg["jobs"], grown, LA.launch_outcomes(log), AS_OF)["new_states"].count() == 0
