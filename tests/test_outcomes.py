"""How jobs turned out, on small hand-built ledgers.  All messages and values are made up."""

from __future__ import annotations

import json
from datetime import date

from jobledger.operators import outcomes as OU
from jobledger.sources.ledger import SCHEMAS
from tests.ledger_builder import jid, job, ledger, payload, state, ts

DAY = 24 * 60


def message(n, job_n, minute, code, arrived=None):
    """A stopped task's message; ``code`` is its exit code as JSON."""
    env = [{"name": "IMPORT_ID", "value": jid(job_n)}, {"name": "PARAMS_FILE", "value": "p.json"}]
    body = {"detail": {"taskArn": "t", "clusterArn": "c", "updatedAt": ts(minute).isoformat(),
                       "containers": [{"lastStatus": "STOPPED", "exitCode": code}],
                       "overrides": {"containerOverrides": [{"environment": env}]}}}
    return (f"m{n}", ts(arrived if arrived is not None else minute), json.dumps(body))


RAW = "message_id string, received_at timestamp, body string"


def test_failures_count_once_and_by_exit_code(spark):
    raw = spark.createDataFrame([
        message(1, 1, 5, 137), message(2, 1, 5, "137", arrived=9),  # one failure, delivered twice
        message(3, 1, 7, 137), message(4, 2, 6, 137), message(5, 2, 8, None), message(6, 2, 9, "n/a"),
        message(7, 3, 9, 1), message(8, 1, 9, 0)], RAW)  # job 3 is unknown, and job 1's last task succeeded
    tables = ledger(spark, jobs=[job(1), job(2)], payloads=[payload(1), payload(2)],
                    states=[state(1, "FAILED", 5), state(1, "SUCCEEDED", 9), state(2, "FAILED", 9)])
    found = OU.failure_profile(raw, tables["jobs"], tables["job_state"], tables["payloads"])
    assert {(r.kind, r.file_type, r.exit_code): (r.failures, r.jobs, r.recovered) for r in found.collect()} == {
        ("workflow", "CSV", 137): (3, 2, 1), ("workflow", "CSV", None): (2, 1, 0)}


def test_time_to_ready(spark):
    """Package 7: two uploads wait for one success; failures count once per import and only in between."""
    jobs = [job(n) for n in range(1, 8)]
    payloads = [payload(n, kind="upload", package=7) for n in (1, 2, 3)] + [payload(n, package=7) for n in (4, 5, 6)] + [
        payload(7, kind="upload", package=8)]
    states = [state(1, "NOT_PROCESSING", 10), state(1, "NOT_PROCESSING", 12), state(2, "NOT_PROCESSING", 20), state(3, "NOT_PROCESSING", 40),
              state(4, "FAILED", 5), state(4, "FAILED", 15), state(4, "LOST", 16), state(5, "FAILED", 20), state(5, "SUCCEEDED", 30),
              state(6, "FAILED", 30), state(6, "FAILED", 40), state(7, "NOT_PROCESSING", 1)]
    t = ledger(spark, jobs=jobs, states=states, payloads=payloads)
    packages = spark.createDataFrame([(7, 1)], "package_id bigint, organization_id bigint")
    found = OU.time_to_ready(t["jobs"], t["job_state"], t["payloads"], packages)
    assert {r.job_id: (r.wait_seconds, r.failed_imports, r.deleted) for r in found.collect()} == {
        jid(1): (1200.0, 2, False), jid(2): (600.0, 1, False), jid(3): (None, 1, False), jid(7): (None, 0, True)}


def test_late_rows_correct_the_backlog(spark):
    """Job 1 failed on the first day, which was reported only on the third; job 2 was not known at all at first."""
    t = ledger(spark, jobs=[job(1), job(2)], states=[
        state(1, "RUNNING", 5), state(1, "FAILED", 10, created=2 * DAY + 1), state(2, "AVAILABLE", 20, created=DAY + 1),
        state(2, "SUCCEEDED", 2 * DAY + 5), state(9, "LOST", 3 * DAY)])
    rows = OU.daily_backlog(t["jobs"], t["job_state"]).where("day < '2024-03-03' or day = '2024-03-04'").collect()
    assert {(r.day, r.state): (r.reported, r.corrected, r.misreported) for r in rows} == {
        (date(2024, 3, 1), "RUNNING"): (1, 0, 0), (date(2024, 3, 1), "FAILED"): (0, 1, 1), (date(2024, 3, 1), "AVAILABLE"): (0, 1, 1),
        (date(2024, 3, 2), "RUNNING"): (1, 0, 0), (date(2024, 3, 2), "FAILED"): (0, 1, 1), (date(2024, 3, 2), "AVAILABLE"): (1, 1, 0),
        (date(2024, 3, 4), "FAILED"): (1, 1, 0), (date(2024, 3, 4), "SUCCEEDED"): (1, 1, 0)}


def test_files_go_once_imported_and_unused(spark):
    def naming(n, kind, *files):
        return (n, kind, json.dumps({"files": list(files)}), None, ts(), ts())

    t = ledger(spark, jobs=[job(n) for n in range(1, 5)], payloads=[
        naming(1, "upload", "a", "b", None), naming(2, "workflow", "a", "a"), naming(3, "append", "b", "c"), naming(4, "workflow", "c")],
        states=[state(1, "NOT_PROCESSING", 1), state(2, "SUCCEEDED", 2), state(3, "SUCCEEDED", 3)])
    found = OU.staging_cleanup(t["jobs"], t["job_state"], t["payloads"])
    assert {r.path: (r.jobs, r.unfinished, r.imported, r.removable) for r in found.collect()} == {
        "a": (2, 0, True, True), "b": (2, 0, True, True), "c": (2, 1, True, False)}


def test_timeline_of_a_failed_job(spark):
    t = ledger(spark, jobs=[job(1), job(2)], states=[state(1, "RUNNING", 1), state(1, "FAILED", 5), state(2, "SUCCEEDED", 5)])
    attempts = spark.createDataFrame([(jid(1), ts(0), "accepted")] * 2, "job_id string, sent_at timestamp, outcome string")
    manifests = spark.createDataFrame([(f"jobs/{jid(n)}/manifest.json", ts(5), "{}") for n in (1, 2)], SCHEMAS["stored_manifests"])
    line = f"lost job={jid(1)} and job={jid(1)} and job={jid(2)}"
    logs = spark.createDataFrame([(ts(6), line)], "ts timestamp, message string")
    raw = spark.createDataFrame([message(1, 1, 5, 1)], RAW)
    found = OU.failure_timeline(t["jobs"], t["job_state"], attempts, raw, manifests, logs)
    assert sorted((r.position, r.source, r.entry, r.copies) for r in found.collect()) == [
        (1, "launch", "accepted", 2), (2, "state", "RUNNING", 1), (3, "manifest", f"jobs/{jid(1)}/manifest.json", 1),
        (3, "message", "FAILED", 1), (3, "state", "FAILED", 1), (6, "log", line, 1)]


def test_empty_ledger(spark):
    t = ledger(spark)
    assert OU.daily_backlog(t["jobs"], t["job_state"]).isEmpty()
    assert OU.staging_cleanup(t["jobs"], t["job_state"], t["payloads"]).isEmpty()
