"""Similar sets, circles and ranges of users against plain loops."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.carry import so_far
from ledgerlens.plans import activity, wallets
from ledgerlens.session import run_dir
from ledgerlens.sources.ledger import load_ledger


@pytest.mark.parametrize("per_block", [3, 10_000])
def test_similar_sets(spark, per_block):
    r = random.Random(8)
    sets = {i: {0, 1} | set(r.choices(range(40), k=r.choice([1, 4, 12]))) for i in range(80)}  # all share the members 0 and 1
    sets |= {100 + i: {0, 1} for i in range(20)} | {200: {39}, 201: {39}}
    rows = [(bytes([k]), bytes([m])) for k, s in sets.items() for m in s]
    got = {(r["a"][0], r["b"][0]): r["shared"] for r in wallets.similar_sets(spark.createDataFrame(rows, "owner binary, member binary"), per_block).collect()}
    want = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2) if 3 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])}
    assert got == want


def test_few_pairs_of_sets_are_counted_in_vain(spark):
    r = random.Random(5)
    sets = {i: set(r.sample(range(250), r.randrange(5, 40))) for i in range(200)}
    sets |= {200 + i: set(r.sample(sorted(sets[i]), len(sets[i]) * 2 // 3)) | {r.randrange(250)} for i in range(50)}
    rows = [(bytes([k]), bytes([m])) for k, s in sets.items() for m in s]
    _, index = wallets._indexed(spark.createDataFrame(rows, "owner binary, member binary"), 1)
    pairs = [(p["a"][0], p["b"][0]) for p in wallets._likely(index, 30).collect()]
    want = {(a, b) for a, b in combinations(sorted(sets), 2) if 3 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])}
    assert want <= set(pairs) and len(pairs) == len(set(pairs)) and len(want) >= 50
    assert len(pairs) < 10 * len(want)  # of 31,125


def test_circles_of_three(spark):
    r = random.Random(9)
    edges = {(a, b): r.randrange(1, 99) for a in range(15) for b in range(15) if a != b and (r.random() < 0.3 or a == 0)}
    rows = [(bytes([a]), bytes([b]), n) for (a, b), n in edges.items()]
    got = sorted((r["a"][0], r["b"][0], r["c"][0], r["passed"]) for r in wallets.directed_triangles(spark.createDataFrame(rows, "src binary, dst binary, amount long")).collect())
    want = sorted(
        (a, b, c, min(edges[a, b], edges[b, c], edges[c, a])) for a in range(15) for b in range(a + 1, 15) for c in range(a + 1, 15)
        if (a, b) in edges and (b, c) in edges and (c, a) in edges
    )
    assert got == want and want


def test_users_of_any_range(spark, sf_small):
    ledger = load_ledger(spark, sf_small)
    users = defaultdict(set)
    for r in activity.user_calls(ledger).select(F.to_date("block_time").alias("day"), "from_address").collect():
        users[r["day"]].add(bytes(r["from_address"]))
    count = lambda first, last: len(set().union(*[u for d, u in users.items() if first <= d <= last]))
    path = run_dir(spark, "users-test")
    activity.store_daily_users(ledger, path)
    stored = activity.stored_users(spark, path)
    for first, last in [(date(2025, 5, 3), date(2025, 8, 9)), (date(2025, 6, 1), date(2025, 6, 1)), (date(2020, 1, 1), date(2030, 1, 1)), (date(2020, 1, 1), date(2020, 1, 2))]:
        assert activity.active_users_between(stored, first, last).first()[0] == pytest.approx(count(first, last), rel=0.05)
    rows = activity.active_users_any_range(spark, sf_small).orderBy("day").collect()
    assert [r["day"] for r in rows] == [min(users) + timedelta(days=i) for i in range((max(users) - min(users)).days + 1)]
    for r in rows[::20] + rows[-1:]:
        for d in (7, 30, 90):
            assert r[f"est_users_{d}d"] == pytest.approx(count(r["day"] - timedelta(days=d - 1), r["day"]), rel=0.05)


def test_values_carried_over_chunks(spark):
    r = random.Random(3)
    rows = [(r.choice("ab"), i, r.choice([None, i, -i])) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    for itself in (True, False):
        got = so_far(df, ["i"], F.floor(F.col("i") / 7), ["k"], last={"l": "v"}, total={"t": "v"}, itself=itself).collect()
        for g in got:
            before = [v for k, i, v in rows if k == g["k"] and (i < g["i"] or itself and i == g["i"]) and v is not None]
            assert (g["l"], int(g["t"])) == (before[-1] if before else None, sum(before))
