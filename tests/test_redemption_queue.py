"""Measured waits and forecast payouts of the redemption queue against a loop."""

from collections import defaultdict, deque
from datetime import timedelta

import pytest

from ledgerlens.plans import matching, reports
from ledgerlens.sources.ledger import load_ledger


@pytest.fixture(params=["sf_small", "odd_dir"])
def queue(request, spark):
    """The folder, its queue in order, and per request the payouts that took from it."""
    folder = request.getfixturevalue(request.param)
    ledger = load_ledger(spark, folder)
    rows = [r for r in reports.redeemer_events(ledger).collect() if r["holder"] is not None and r["amount"] is not None]
    rows.sort(key=lambda r: (r["block_number"], bytes(r["tx_hash"]), r["log_index"]))
    open_requests, taken = defaultdict(deque), defaultdict(list)
    for r in rows:
        key, amount = (bytes(r["tx_hash"]), r["log_index"]), int(r["amount"])
        if r["event_type"] == "inflow":
            open_requests[r["holder"]].append([key, amount])
            continue
        waiting = open_requests[r["holder"]]
        while amount and waiting:
            part = min(amount, waiting[0][1])
            taken[waiting[0][0]].append((part, r["block_time"]))
            amount -= part
            waiting[0][1] -= part
            if not waiting[0][1]:
                waiting.popleft()
    return folder, rows, taken, ledger.logs.agg({"block_time": "max"}).first()[0]


def test_waits_and_end_times(spark, queue):
    folder, rows, taken, _ = queue
    requests = {(bytes(r["tx_hash"]), r["log_index"]): r for r in rows if r["event_type"] == "inflow"}
    got = matching.redemption_wait_measured(spark, folder).collect()
    assert len(got) == len(requests) > 0
    for g in got:
        key = (bytes(g["tx_hash"]), g["log_index"])
        r, parts = requests[key], taken[key]
        paid = sum(p for p, _ in parts)
        assert g["redeemed"] == pytest.approx(paid / 1e6)
        if paid:
            mean = sum(p * (t - r["block_time"]).total_seconds() for p, t in parts) / paid / 86400
            assert g["mean_wait_days"] == pytest.approx(mean)
        else:
            assert g["mean_wait_days"] is None
        assert g["fully_redeemed_at"] == (parts[-1][1] if paid and paid == int(r["amount"]) else None)


def test_payout_forecast(spark, queue):
    folder, rows, taken, now = queue
    pace = sum(int(r["amount"]) for r in rows if r["event_type"] == "withdrawal" and r["block_time"] > now - timedelta(days=30)) / 30
    want, ahead = {}, 0
    for r in rows:
        key = (bytes(r["tx_hash"]), r["log_index"])
        left = int(r["amount"]) - sum(p for p, _ in taken[key]) if r["event_type"] == "inflow" else 0
        if left:
            want[key] = (left / 1e6, ahead / 1e6, (ahead + left) / pace if pace else None)
            ahead += left
    got = {(bytes(g["tx_hash"]), g["log_index"]): (g["waiting_shares"], g["ahead_shares"], g["est_wait_days"]) for g in matching.redemption_payout_forecast(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for key in want:
        assert got[key] == pytest.approx(want[key])


def test_few_shuffles_once_matched(spark, sf_small):
    plan = matching.redemption_wait_measured(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") < 20
