"""Small hand-built ledgers for scenario tests.  All ids and values are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from jobledger.sources.ledger import SCHEMAS

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def ts(minutes: float = 0) -> datetime:
    return T0 + timedelta(minutes=minutes)


def jid(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


def job(n, org=1, user=1, completed=False, task=None, submitted_at=None, created=0, payload_id=None):
    return (jid(n), payload_id if payload_id is not None else n, org, user, completed, task, submitted_at,
            ts(created), ts(created))


def state(job_n, name, sent, created=None, sid=None):
    sid = sid or f"s-{job_n}-{name}-{sent}-{created}"
    return (sid, jid(job_n), name, ts(sent), ts(created if created is not None else sent))


def payload(n, kind="workflow", package=None, dataset=1, user=1, channels=None, package_col="same"):
    import json

    body = {"packageId": package, "datasetId": dataset, "userId": user, "encryptionKey": "k-test"}
    if package is None:
        body.pop("packageId")
    if kind == "upload":
        body.update({"files": ["a.csv"], "size": 10})
    else:
        body.update({"files": ["a.csv"], "assetDirectory": "assets/", "fileType": "CSV", "packageType": "Tabular"})
    if channels is not None:
        body["channels"] = channels
    col = package if package_col == "same" else package_col
    return (n, kind, json.dumps(body), col, T0, T0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def ledger(spark, jobs=(), states=(), payloads=(), quotas=()):
    return {
        "jobs": frame(spark, "jobs", list(jobs)),
        "job_state": frame(spark, "job_state", list(states)),
        "payloads": frame(spark, "payloads", list(payloads)),
        "organization_quota": frame(spark, "organization_quota", list(quotas)),
    }
