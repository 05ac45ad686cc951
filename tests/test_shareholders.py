"""Share gains, concentration and rewards against loops over the same ledgers."""

from collections import defaultdict, deque
from datetime import timedelta, timezone

import pytest

from ledgerlens.plans import shareholders as S
from ledgerlens.sources.ledger import load_ledger

ZERO = bytes(20)


class Ledger:
    def __init__(self, spark, folder):
        ledger = load_ledger(spark, folder)
        self.cfg = ledger.cfg
        rows = {(r["tx_hash"], r["log_index"]): r for r in ledger.tokens.collect()}.values()
        self.last = max(r["block_time"] for r in rows)
        self.rows = sorted(rows, key=lambda r: (r["block_number"], bytes(r["tx_hash"]), r["log_index"]))
        self.shares = [r for r in self.rows if r["contract_address"] == self.cfg.pool]
        self.own = {ZERO, *self.cfg.registry_addresses()}


@pytest.fixture(params=["sf_small", "odd_dir"])
def ledger(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, Ledger(spark, folder)


def test_share_gains(spark, ledger):
    folder, book = ledger
    money, minted = defaultdict(int), defaultdict(int)
    for r in book.rows:
        key = (r["block_number"], bytes(r["tx_hash"]))
        ends = (r["from_address"], r["to_address"])
        if r["contract_address"] == book.cfg.stable and book.cfg.pool in ends:
            money[key] += int(r["value"])
        if r["contract_address"] == book.cfg.pool and ZERO in ends:
            minted[key] += int(r["value"])
    prices = [(k, money[k] / minted[k]) for k in sorted(money) if money[k] > 0 and minted[k] > 0]
    want, wallets = {}, defaultdict(deque)
    for r in book.shares:
        if r["from_address"] == r["to_address"]:
            continue
        before = [p for k, p in prices if k <= (r["block_number"], bytes(r["tx_hash"]))]
        price = before[-1] if before else prices[0][1]
        need, cost, got = int(r["value"]), 0.0, 0
        queue = wallets[r["from_address"]]
        while need and queue:
            take = min(need, queue[0][0])
            cost, got, need = cost + take * queue[0][1], got + take, need - take
            queue[0][0] -= take
            if not queue[0][0]:
                queue.popleft()
        wallets[r["to_address"]].append([int(r["value"]), price])
        if r["from_address"] not in book.own:
            want[bytes(r["tx_hash"]), r["log_index"]] = (r["from_address"], got / 1e6, cost / 1e6, got * price / 1e6)
    rows = S.share_gains_realised(spark, folder).collect()
    assert len(rows) == len(want) > 10
    for r in rows:
        holder, shares, cost, proceeds = want[bytes(r["tx_hash"]), r["log_index"]]
        assert r["holder"] == holder
        assert [r["shares"], r["cost_usdc"], r["proceeds_usdc"]] == pytest.approx([shares, cost, proceeds], rel=1e-9, abs=1e-9)
        assert r["gain_usdc"] == pytest.approx(proceeds - cost, abs=0.0051)


@pytest.mark.parametrize("per_range", [7, 100_000])
def test_concentration(spark, ledger, per_range):
    folder, book = ledger
    day_of = lambda r: r["block_time"].replace(tzinfo=timezone.utc).date() if r["block_time"].tzinfo is None else r["block_time"].astimezone(timezone.utc).date()
    by_day = defaultdict(list)
    for r in book.shares:
        by_day[day_of(r)].append(r)
    got = {r["day"]: r for r in S.share_concentration_daily(spark, folder, per_range).collect()}
    day, balance = min(by_day), defaultdict(int)
    while day <= max(by_day):
        for r in by_day.get(day, []):
            balance[r["to_address"]] += int(r["value"])
            balance[r["from_address"]] -= int(r["value"])
        held = sorted(b for a, b in balance.items() if b > 0 and a not in book.own)
        row, n, total = got.pop(day), len(held), sum(held)
        assert row["holders"] == n
        if n:
            half = next(k for k in range(1, n + 1) if 2 * sum(held[-k:]) >= total)
            gini = sum((2 * i - n - 1) * b for i, b in enumerate(held, 1)) / (n * total)
            assert row["half_holders"] == half
            assert [row["top10_share"], row["gini"]] == pytest.approx([sum(held[-10:]) / total, gini], abs=1e-9)
        else:
            assert row["top10_share"] is None and row["half_holders"] is None and row["gini"] is None
        day += timedelta(days=1)
    assert not got


def test_rewards_pay_out_the_budget(spark, ledger):
    folder, book = ledger
    balance, since, points = defaultdict(int), {}, defaultdict(int)
    for r in sorted(book.shares, key=lambda r: r["block_time"]):
        for a, v in ((r["to_address"], int(r["value"])), (r["from_address"], -int(r["value"]))):
            points[a] += max(balance[a], 0) * int((r["block_time"] - since.get(a, r["block_time"])).total_seconds())
            balance[a] += v
            since[a] = r["block_time"]
    for a in balance:
        points[a] += max(balance[a], 0) * int((book.last - since[a]).total_seconds())
    points = {a: p for a, p in points.items() if p > 0 and a not in book.own}
    budget, total = 10**12 + 7, sum(points.values())
    units = {a: budget * p // total for a, p in points.items()}
    most = sorted(points, key=lambda a: (-(budget * points[a] % total), bytes(a)))
    for a in most[: budget - sum(units.values())]:
        units[a] += 1
    got = {r["holder"]: (int(r["points"]), int(r["reward_units"])) for r in S.reward_distribution(spark, folder, budget).collect()}
    assert sum(u for _, u in got.values()) == budget
    assert got == {a: (points[a], units[a]) for a in points}
