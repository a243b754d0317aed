"""Current state, the job view and the completion rules on small ledgers."""

from __future__ import annotations

import random

from jobledger.operators import views as V
from tests.ledger_builder import job, jid, ledger, state


def current(spark, states):
    lg = ledger(spark, states=states)
    return {r.job_id: r.state for r in V.current_state(lg["job_state"]).collect()}


def test_later_event_wins_over_later_arrival(spark):
    # AVAILABLE, then an UPLOADING row dated a minute earlier arrives afterwards.
    rows = [state(1, "AVAILABLE", sent=10, created=10), state(1, "UPLOADING", sent=9, created=11)]
    assert current(spark, rows) == {jid(1): "AVAILABLE"}


def test_tie_on_event_time_goes_to_later_arrival(spark):
    names = ["UPLOADING", "AVAILABLE", "SUBMITTED", "PENDING", "RUNNING", "SUCCEEDED"]
    rows = [state(1, n, sent=5, created=5 + i) for i, n in enumerate(names)]
    assert current(spark, rows) == {jid(1): "SUCCEEDED"}


def test_tie_on_both_times_goes_to_greater_id(spark):
    rows = [state(1, "FAILED", 5, 5, sid="a"), state(1, "LOST", 5, 5, sid="b")]
    assert current(spark, rows) == {jid(1): "LOST"}


def test_late_success_does_not_replace_failure(spark):
    rows = [state(1, "FAILED", sent=60, created=60), state(1, "SUCCEEDED", sent=0, created=61)]
    assert current(spark, rows) == {jid(1): "FAILED"}


def test_arrival_order_does_not_matter(spark):
    rng = random.Random(7)
    rows = []
    for j in range(1, 30):
        for i in range(rng.randint(1, 6)):
            rows.append(state(j, rng.choice(["AVAILABLE", "RUNNING", "FAILED", "SUCCEEDED"]), sent=i * 10 + j,
                              created=rng.randint(0, 1000)))
    expected = current(spark, rows)
    for _ in range(3):
        rng.shuffle(rows)
        shuffled = [(s[0], s[1], s[2], s[3], s[4]) for s in rows]
        assert current(spark, shuffled) == expected


def test_job_view_submission_and_dropped_jobs(spark):
    lg = ledger(spark,
                jobs=[job(1), job(2), job(3)],
                states=[state(1, "SUBMITTED", 1), state(1, "SUBMITTED", 3), state(1, "RUNNING", 5),
                        state(2, "AVAILABLE", 1)])
    rows = {r.id: r for r in V.job_view(lg["jobs"], lg["job_state"]).collect()}
    assert set(rows) == {jid(1), jid(2)}
    assert rows[jid(1)].state == "RUNNING"
    assert rows[jid(1)].submitted_at.minute == 3
    assert rows[jid(2)].submitted_at is None


def test_half_task_id_reads_as_none(spark):
    lg = ledger(spark, jobs=[job(1, task=("arn", None)), job(2, task=("arn", "cluster"))],
                states=[state(1, "RUNNING", 1), state(2, "RUNNING", 1)])
    rows = {r.id: r.task_id for r in V.job_view(lg["jobs"], lg["job_state"]).collect()}
    assert rows[jid(1)] is None
    assert tuple(rows[jid(2)]) == ("arn", "cluster")


def test_completed_and_running_disagree_with_backfill(spark):
    lg = ledger(spark, jobs=[job(1, completed=True)],
                states=[state(1, "SUCCEEDED", 1), state(1, "RUNNING", 2)])
    ever = {r.job_id: r.completed for r in V.completion_ever(lg["job_state"]).collect()}
    cur = {r.job_id: r.completed for r in V.completion_current(lg["job_state"]).collect()}
    assert ever[jid(1)] is True and cur[jid(1)] is False
    drift = V.completion_drift(lg["jobs"], lg["job_state"]).collect()
    assert [(r.id, r.stored, r.ever, r.current) for r in drift] == [(jid(1), True, True, False)]


def test_cancelled_counts_only_for_backfill(spark):
    lg = ledger(spark, states=[state(1, "CANCELLED", 1)])
    assert V.completion_ever(lg["job_state"]).first().completed is False
    assert V.completion_current(lg["job_state"]).first().completed is True


def test_jobs_are_looked_up_by_id(spark):
    lg = ledger(spark, jobs=[job(1), job(2), job(3)],
                states=[state(1, "AVAILABLE", 1), state(1, "SUBMITTED", 2), state(2, "RUNNING", 1)])
    ids = spark.createDataFrame([(jid(1),), (jid(1),), (jid(3),), (jid(9),), (None,)], "id string")
    rows = V.look_up_jobs(lg["jobs"], lg["job_state"], ids).collect()
    assert [(r.id, r.state) for r in rows] == [(jid(1), "SUBMITTED")]
