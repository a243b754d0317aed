"""Package states and keyset paging."""

from __future__ import annotations

import base64

import pytest
from pyspark.sql import functions as F

from jobledger.operators import packages as PK
from tests.conftest import table_dir
from tests.ledger_builder import jid, job, ledger, payload, state


def test_package_state_prefers_latest_arrival_and_skips_appends(spark):
    lg = ledger(spark,
                jobs=[job(1), job(2), job(3)],
                states=[state(1, "SUCCEEDED", 1, 1), state(2, "SUCCEEDED", 2, 2), state(3, "FAILED", 3, 3)],
                payloads=[payload(1, kind="upload", package=5), payload(2, package=5),
                          payload(3, kind="append", package=5, channels=[])])
    rows = PK.package_states(lg["jobs"], lg["job_state"], lg["payloads"]).collect()
    assert [(r.job_id, r.package_state) for r in rows] == [(jid(2), "READY")]


def test_uploading_package_is_unavailable_and_datasets_separate(spark):
    lg = ledger(spark, jobs=[job(1), job(2)],
                states=[state(1, "UPLOADING", 1), state(2, "SUCCEEDED", 1)],
                payloads=[payload(1, kind="upload", package=5, dataset=1), payload(2, package=5, dataset=2)])
    rows = {r.dataset_id: r.package_state for r in
            PK.package_states(lg["jobs"], lg["job_state"], lg["payloads"]).collect()}
    assert rows == {1: "UNAVAILABLE", 2: "READY"}


def test_two_pages_of_one(spark):
    lg = ledger(spark, jobs=[job(1, created=1), job(2, created=2)],
                states=[state(1, "AVAILABLE", 1), state(2, "AVAILABLE", 2)],
                payloads=[payload(1, package=8), payload(2, package=8)])
    first = PK.page_jobs(lg["jobs"], lg["job_state"], lg["payloads"], 8, size=1).collect()
    assert [r.id for r in first] == [jid(1)] and first[0].next_cursor
    text = base64.b64decode(first[0].next_cursor).decode()
    _, cid, millis = text.split(":")
    assert cid == jid(2)
    second = PK.page_jobs(lg["jobs"], lg["job_state"], lg["payloads"], 8, size=1, cursor=first[0].next_cursor)
    rows = second.collect()
    assert [r.id for r in rows] == [jid(2)] and rows[0].next_cursor is None
    assert int(millis) > 0
    with pytest.raises(ValueError):
        PK.page_jobs(lg["jobs"], lg["job_state"], lg["payloads"], 8, size=1, cursor="not-a-cursor")


@pytest.mark.parametrize("tables", ["sf0.01"])
def test_pages_cover_each_job_once(spark, tables):
    from jobledger.plans import packages

    pages = packages.package_job_pages(spark, table_dir(tables), size=3)
    assert pages.groupBy("job_id").count().where(F.col("count") > 1).count() == 0
    per_page = pages.groupBy("package_id", "page").agg(F.count(F.lit(1)).alias("n"),
                                                       F.count_distinct("page_cursor").alias("c"))
    assert per_page.where(F.col("n") > 3).count() == 0
    assert per_page.where((F.col("page") > 1) & (F.col("c") != 1)).count() == 0


def test_laid_out_ledger_round_trips(spark):
    import os
    import tempfile

    from jobledger.operators import views as V
    from jobledger.sources.layout import write_ledger
    from jobledger.sources.ledger import read_table
    from tests.oracle import rows_of

    base = table_dir("odd")
    ledger = {n: read_table(spark, base, n) for n in ("jobs", "job_state", "payloads", "organization_quota")}
    out = os.path.join(tempfile.mkdtemp(prefix="layout-"), "ledger")
    write_ledger(ledger, out, files_per_table=4)
    for name, df in ledger.items():
        back = read_table(spark, out, name)
        cols = df.columns
        assert rows_of([tuple(r) for r in back.collect()], cols) == rows_of([tuple(r) for r in df.collect()], cols)
    view = V.job_view(read_table(spark, out, "jobs"), read_table(spark, out, "job_state"))
    assert view.count() == V.job_view(ledger["jobs"], ledger["job_state"]).count()
