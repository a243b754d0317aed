"""Decoding and resolving task status messages; the package outbox and cancellations.

The message bodies below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from jobledger.operators import events as EV
from jobledger.sources.ledger import SCHEMAS
from tests.ledger_builder import jid, job, ledger, payload

RECEIVED = datetime(2024, 3, 2, tzinfo=timezone.utc)


def body(job_id=None, status=None, exit_code="absent", updated="2024-03-01T10:00:00Z", task="task-7",
         cluster="cluster-1", env=None, containers=None):
    job_id = job_id or jid(1)
    env = env if env is not None else [{"name": "IMPORT_ID", "value": job_id},
                                       {"name": "PARAMS_FILE", "value": f"s3://ledger/jobs/{job_id}/manifest.json"}]
    if containers is None:
        c = {}
        if status:
            c["lastStatus"] = status
        if exit_code != "absent":
            c["exitCode"] = exit_code
        containers = [c]
    detail = {"taskArn": task, "clusterArn": cluster, "updatedAt": updated, "containers": containers,
              "overrides": {"containerOverrides": [{"environment": env}]}}
    for k in [k for k, v in detail.items() if v is None]:
        detail.pop(k)
    return json.dumps({"detail": detail})


def decode(spark, bodies):
    raw = spark.createDataFrame([(f"m{i}", RECEIVED, b) for i, b in enumerate(bodies)], SCHEMAS["raw_events"])
    return {r.message_id: r for r in EV.decode_task_events(raw).collect()}


def test_state_from_first_container(spark):
    rows = decode(spark, [body(status="RUNNING"), body(exit_code=0), body(exit_code="0"), body(exit_code=1),
                          body(status="PROVISIONING"), body(containers=[]), body(exit_code="")])
    assert [rows[f"m{i}"].state for i in range(7)] == [
        "RUNNING", "SUCCEEDED", "SUCCEEDED", "FAILED", "FAILED", "FAILED", "FAILED"]
    assert all(r.error is None for r in rows.values())


def test_malformed_messages_are_rejected(spark):
    good = body(status="PENDING")
    bad = [good[:40], "[]", body(task=None), body(cluster=None), body(updated="2024-03-01T10:00:00"),
           body(updated=1709709374294), body(env=[{"name": "PARAMS_FILE", "value": "x"}]),
           body(env=[{"name": "IMPORT_ID", "value": "not-a-uuid"}, {"name": "PARAMS_FILE", "value": "x"}]),
           body(env=[{"name": "IMPORT_ID", "value": jid(1)}]),
           body(env=[{"name": "IMPORT_ID", "value": jid(1)}, {"name": "PARAMS_FILE", "value": "s3://x/%G1"}])]
    rows = decode(spark, bad)
    for r in rows.values():
        assert r.error is not None
        assert r.job_id is None and r.state is None and r.sent_at is None


def test_last_variable_wins_and_ids_are_lower_cased(spark):
    env = [{"name": "IMPORT_ID", "value": jid(1)}, {"name": "IMPORT_ID", "value": "AAAAAAAA-0000-0000-0000-00000000000B"},
           {"name": "PARAMS_FILE", "value": "s3%3A%2F%2Fledger%2Fjobs%2Fx"}]
    r = decode(spark, [body(env=env, status="RUNNING", updated="2024-03-01T11:00:00.123+01:00")])["m0"]
    assert r.job_id == "aaaaaaaa-0000-0000-0000-00000000000b"
    assert r.manifest_uri == "s3://ledger/jobs/x"
    assert r.sent_at == datetime(2024, 3, 1, 10, 0, 0, 123000)


def test_unknown_job_goes_to_dead_letters(spark):
    lg = ledger(spark, jobs=[job(1, task=("stored-task", "stored-cluster"))])
    raw = spark.createDataFrame([("m0", RECEIVED, body(status="RUNNING")),
                                 ("m1", RECEIVED, body(job_id=jid(2), status="RUNNING")),
                                 ("m2", RECEIVED, "{")], SCHEMAS["raw_events"])
    classified = EV.classify_task_events(raw, lg["jobs"], "ledger-etl-store")
    accepted = EV.accepted_events(classified).collect()
    rejects = {r.message_id: r.stage for r in EV.event_rejects(classified).collect()}
    assert [r.message_id for r in accepted] == ["m0"]
    assert accepted[0].task_arn == "stored-task"
    assert accepted[0].manifest_uri == f"s3://ledger-etl-store/jobs/{jid(1)}/manifest.json"
    assert rejects == {"m1": "resolve", "m2": "decode"}


def test_append_payloads_push_nothing_and_missing_packages_cancel(spark):
    lg = ledger(spark, jobs=[job(1, payload_id=1), job(2, payload_id=2)],
                payloads=[payload(1, package=5), payload(2, package=6, channels=[])])
    raw = spark.createDataFrame([("m0", RECEIVED, body(job_id=jid(1), exit_code=0)),
                                 ("m1", RECEIVED, body(job_id=jid(2), exit_code=0))], SCHEMAS["raw_events"])
    accepted = EV.accepted_events(EV.classify_task_events(raw, lg["jobs"]))
    updates = EV.package_updates(EV.resolve_payloads(accepted, lg["payloads"]))
    rows = updates.collect()
    assert [(r.job_id, r.package_state) for r in rows] == [(jid(1), "READY")]
    packages = spark.createDataFrame([], SCHEMAS["packages"])
    cancels = EV.cancel_missing_packages(updates, packages).collect()
    assert [(c.job_id, c.state) for c in cancels] == [(jid(1), "CANCELLED")]
    assert (cancels[0].created_at - RECEIVED.replace(tzinfo=None)).microseconds == 1


def test_unknown_payload_id_is_an_error(spark):
    lg = ledger(spark, jobs=[job(1, payload_id=99)], payloads=[payload(1, package=5)])
    raw = spark.createDataFrame([("m0", RECEIVED, body(exit_code=0))], SCHEMAS["raw_events"])
    accepted = EV.accepted_events(EV.classify_task_events(raw, lg["jobs"]))
    row = EV.resolve_payloads(accepted, lg["payloads"]).first()
    assert row.error is not None and row.payload is None
