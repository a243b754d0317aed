"""Input that looks almost right is rejected, and updates write each row once (all values made up)."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

import pytest

from jobledger.functions.exprs import one_json_object
from jobledger.functions.ids import is_uuid
from jobledger.functions.payloads import channels_count, channels_is_list, parse
from jobledger.operators.events import decode_task_events
from jobledger.sources.ledger import SCHEMAS
from jobledger.sources.manifests import read_manifests, write_manifests
from tests.ledger_builder import jid, job, payload, state

T0 = datetime(2024, 3, 1, tzinfo=timezone.utc)


def body(exit_code="0", job_id=jid(1)):
    env = [{"name": "IMPORT_ID", "value": job_id}, {"name": "PARAMS_FILE", "value": "s3://b/m.json"}]
    return json.dumps({"detail": {"taskArn": "t", "clusterArn": "c", "updatedAt": "2024-03-01T00:00:00Z",
                                  "containers": [{"exitCode": exit_code}],
                                  "overrides": {"containerOverrides": [{"environment": env}]}}})


def decoded(spark, text):
    return decode_task_events(spark.createDataFrame([("m", T0, text)], SCHEMAS["raw_events"])).first()


@pytest.mark.parametrize("text", [body() + " x", body() + body(), body() + "," + body(), body().replace('"', "'"),
                                  "[" + body() + "]", body(job_id=jid(1) + "\n")])
def test_malformed_messages_are_errors(spark, text):
    assert decoded(spark, text).error


@pytest.mark.parametrize("code,expected", [("0", "SUCCEEDED"), (0, "SUCCEEDED"), ("0.0", "SUCCEEDED"), ("0d", "FAILED"),
                                           ("1e-400", "FAILED"), ("", "FAILED"), (1, "FAILED")])
def test_only_a_zero_exit_code_succeeds(spark, code, expected):
    assert decoded(spark, body(code)).state == expected


def test_ids_with_a_line_break_are_not_ids(spark):
    rows = spark.createDataFrame([(jid(1),), (jid(1) + "\n",), (None,)], "t string")
    assert [r[0] for r in rows.select(is_uuid(rows.t)).collect()] == [True, False, False]


def test_channels_must_be_a_list(spark):
    texts = ['{"channels": ["a", "b"]}', '{"channels": []}', '{"channels": "[x"}', '{"channels": null}', "{}", '{"channels": "[1]"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse("t").alias("p"))
    found = rows.select(channels_is_list(rows.t, rows.p), channels_count(rows.t, rows.p)).collect()
    assert [tuple(r) for r in found] == [(True, 2), (True, 0), (False, None), (False, None), (False, None), (False, None)]


def test_manifests_over_several_lines_survive_storage(spark):
    text = json.dumps({"type": "upload", "importId": jid(1), "organizationId": 1, "content": {"packageId": 5}}, indent=1)
    path = tempfile.mkdtemp(prefix="manifests-") + "/m"
    write_manifests(spark.createDataFrame([("a", text), ("b", text + " tail")], "address string, manifest string"), path)
    found = read_manifests(spark, path).collect()
    assert sorted((r.job_id or "", r.package_id or 0, r.error is None) for r in found) == [("", 0, False), (jid(1), 5, True)]


def test_one_json_object(spark):
    rows = spark.createDataFrame([('{"a": 1}',), ('{"a": 1} {"a": 2}',), ("null",), ("",), (None,)], "t string")
    found = rows.select(one_json_object(rows.t, SCHEMAS["upload_results"])).collect()
    assert [r[0] is not None for r in found] == [True, False, False, False, False]
