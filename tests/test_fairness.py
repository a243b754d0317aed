"""Fair scheduling scenarios: one-pass selection, next pick and the exact replay."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobledger.operators import fairness as FA
from jobledger.operators.replay import scheduler_replay
from tests.conftest import table_dir
from tests.ledger_builder import jid, job, ledger, payload, state

AS_OF = datetime(2024, 3, 29, tzinfo=timezone.utc)


def build(spark, specs, quotas=None):
    """specs: list of (org, user, package); job n is created and made AVAILABLE at minute n."""
    jobs, states, payloads = [], [], []
    for n, (org, user, pkg) in enumerate(specs, start=1):
        jobs.append(job(n, org=org, user=user, created=n))
        states.append(state(n, "AVAILABLE", sent=n))
        payloads.append(payload(n, package=pkg))
    orgs = sorted({s[0] for s in specs})
    quotas = quotas or {o: 10 for o in orgs}
    return ledger(spark, jobs, states, payloads, [(o, q, None) for o, q in quotas.items()])


def eligible(lg):
    return FA.eligible_jobs(lg["jobs"], lg["job_state"], lg["payloads"], lg["organization_quota"])


def replay_order(spark, lg, field):
    rows = scheduler_replay(eligible(lg), lg["organization_quota"], AS_OF).orderBy("step").collect()
    return [getattr(r, field) for r in rows]


def share_order(lg, field):
    sel = FA.fair_share(eligible(lg))
    rows = sel.orderBy(*FA.LAUNCH_ORDER).collect()
    return [getattr(r, field) for r in rows]


def test_organizations_take_turns(spark):
    lg = build(spark, [(1, 1, 11), (1, 1, 12), (2, 1, 21), (2, 1, 22), (3, 1, 31), (3, 1, 32)])
    assert replay_order(spark, lg, "organization_id") == [1, 2, 3, 1, 2, 3]
    assert share_order(lg, "organization_id") == [1, 2, 3, 1, 2, 3]


def test_users_take_turns(spark):
    lg = build(spark, [(1, u, 100 + i) for i, u in enumerate([1, 1, 2, 2, 3, 3])])
    assert replay_order(spark, lg, "user_id") == [1, 2, 3, 1, 2, 3]
    assert share_order(lg, "user_id") == [1, 2, 3, 1, 2, 3]


def test_users_across_organizations(spark):
    specs = []
    for org, users in ((1, (1, 2)), (2, (4, 5)), (3, (7, 8))):
        for u in users:
            specs += [(org, u, 1000 + len(specs)), (org, u, 1000 + len(specs) + 1)]
    lg = build(spark, specs)
    assert replay_order(spark, lg, "user_id") == [1, 4, 7, 2, 5, 8] * 2


def test_uneven_users(spark):
    lg = build(spark, [(1, 1, 1), (1, 1, 2), (1, 2, 3)])
    assert replay_order(spark, lg, "user_id") == [1, 2, 1]
    assert share_order(lg, "user_id") == [1, 2, 1]


def test_package_exclusion(spark):
    lg = build(spark, [(1, 1, 1), (1, 1, 1), (2, 1, 1)])
    assert replay_order(spark, lg, "job_id") == [jid(1), jid(3)]
    assert share_order(lg, "id") == [jid(1), jid(3)]


def test_quota_limits(spark):
    specs = [(1, 1, 100 + i) for i in range(50)] + [(2, 2, 200 + i) for i in range(50)] + \
            [(3, 3, 300 + i) for i in range(8)]
    lg = build(spark, specs, quotas={1: 2, 2: 2, 3: 10})
    order = replay_order(spark, lg, "organization_id")
    assert sorted(order[:6]) == [1, 1, 2, 2, 3, 3] and order[6:] == [3] * 6
    share = share_order(lg, "organization_id")
    assert sorted(share[:6]) == [1, 1, 2, 2, 3, 3] and share[6:] == [3] * 6


def test_null_users_and_missing_quota_take_no_part(spark):
    lg = build(spark, [(1, 1, 1), (1, None, 2), (2, 1, 3)], quotas={1: 10})
    assert {r.id for r in eligible(lg).collect()} == {jid(1)}


def test_null_packages_block_each_other(spark):
    jobs = [job(1), job(2)]
    states = [state(1, "RUNNING", 1), state(2, "AVAILABLE", 2)]
    payloads = [payload(1, package=None, package_col=None), payload(2, package=None, package_col=None)]
    lg = ledger(spark, jobs, states, payloads, [(1, 10, None)])
    assert eligible(lg).count() == 0


def test_zero_quota_admits_nothing(spark):
    lg = build(spark, [(1, 1, 1)], quotas={1: 0})
    assert eligible(lg).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_selection_laws(spark, tables):
    from jobledger.plans import scheduling

    sel = scheduling.fair_share(spark, table_dir(tables))
    el = scheduling.eligible_jobs(spark, table_dir(tables))
    free = el.select("organization_id", (F.col("slots_allowed") - F.col("in_motion")).alias("free")).distinct()
    per_org = sel.groupBy("organization_id").count().join(free, "organization_id")
    assert per_org.where(F.col("count") > F.col("free")).count() == 0
    assert sel.groupBy("organization_id", "package_id").count().where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_replay_equals_repeated_single_picks(spark, tables):
    """The replay against the loop it stands for: pick the single next job, mark it, repeat."""
    from jobledger.plans import scheduling

    base = table_dir(tables)
    got = [tuple(r) for r in scheduling.scheduler_replay(spark, base).orderBy("step").collect()]
    rows = [r.asDict() for r in scheduling.eligible_jobs(spark, base).collect()]
    assert got == brute_force_replay(rows, AS_OF)


def brute_force_replay(rows, as_of):
    """The single-pick loop itself over eligible rows (dicts), as (step, id, org, user, package)."""
    from datetime import timedelta

    ls = {(r["organization_id"], r["user_id"]): r["last_submitted"].replace(tzinfo=timezone.utc) for r in rows}
    in_motion = {r["organization_id"]: r["in_motion"] for r in rows}
    slots = {r["organization_id"]: r["slots_allowed"] for r in rows}
    waiting = {r["id"]: r for r in rows}
    blocked, out = set(), []
    while True:
        best = None
        for r in waiting.values():
            o = r["organization_id"]
            if in_motion[o] >= slots[o] or (o, r["package_id"]) in blocked:
                continue
            key = (ls[(o, r["user_id"])], in_motion[o] / slots[o], r["sent_at"], r["id"])
            if best is None or key < best[0]:
                best = (key, r)
        if best is None:
            return out
        r = best[1]
        o = r["organization_id"]
        out.append((len(out) + 1, r["id"], o, r["user_id"], r["package_id"]))
        del waiting[r["id"]]
        in_motion[o] += 1
        blocked.add((o, r["package_id"]))
        ls[(o, r["user_id"])] = AS_OF + timedelta(microseconds=len(out))


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_replay_random_ledgers(spark, seed):
    """Random small ledgers with shared packages, null packages, busy slots and users whose
    last submission lies after the replay's start (made-up data)."""
    import random

    rng = random.Random(seed)
    jobs, states, payloads = [], [], []
    minutes_to_as_of = int((AS_OF - datetime(2024, 3, 1, tzinfo=timezone.utc)).total_seconds() // 60)
    for n in range(1, 70):
        org, user = rng.randint(1, 3), rng.randint(1, 4)
        pkg = rng.choice([None, 1, 2, 3, 4, 5, 6, 7, 8])
        jobs.append(job(n, org=org, user=user, created=n))
        kind = rng.random()
        if kind < 0.15:
            states.append(state(n, "RUNNING", n))
        elif kind < 0.25:
            # A past or a future submission of this user, then the job finished.
            when = minutes_to_as_of + rng.choice([-600, 5, 30]) if rng.random() < 0.5 else n
            states.append(state(n, "SUBMITTED", when))
            states.append(state(n, "SUCCEEDED", when + 1))
        else:
            states.append(state(n, "AVAILABLE", rng.randint(0, 5)))
        payloads.append(payload(n, package=pkg, package_col=pkg))
    quotas = [(o, rng.randint(1, 5), None) for o in (1, 2, 3)]
    lg = ledger(spark, jobs, states, payloads, quotas)
    el = eligible(lg)
    got = [tuple(r) for r in scheduler_replay(el, lg["organization_quota"], AS_OF).orderBy("step").collect()]
    want = brute_force_replay([r.asDict() for r in el.collect()], AS_OF)
    assert got == want


def test_replay_refuses_a_submission_inside_the_replayed_steps(spark):
    from datetime import timedelta

    lg = build(spark, [(1, 1, 1), (1, 2, 2)])
    el = eligible(lg).withColumn(
        "last_submitted", F.when(F.col("user_id") == 2, F.lit(AS_OF + timedelta(microseconds=1)))
        .otherwise(F.col("last_submitted")))
    with pytest.raises(ValueError):
        scheduler_replay(el, lg["organization_quota"], AS_OF).collect()


def test_a_large_quota_is_not_sorted_per_organization(spark):
    lg = build(spark, [(1, user, 100 + n) for n, user in enumerate((1, 1, 1, 2, 3))], quotas={1: 5000})
    selected = FA.fair_share(eligible(lg))
    assert "Window" not in selected._jdf.queryExecution().executedPlan().toString()
    found = sorted((r.slot, r.turn, r.id) for r in selected.collect())
    assert found == [(1, 1, jid(1)), (2, 1, jid(4)), (3, 1, jid(5)), (4, 2, jid(2)), (5, 3, jid(3))]
