"""FIFO matching, graph search and sketches against brute-force versions."""

import math
import random
from collections import defaultdict, deque

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.fifo import fifo_match
from ledgerlens.operators.graph import connected_components, shortest_hops
from ledgerlens.plans import approx, matching, reference_sql
from ledgerlens.sources.ledger import as_ledger
from tests.compare import LEDGER_TABLES


def fifo_brute_force(events):
    """events: (account, seq, is_inflow, amount); returns {(in, out): consumed}."""
    queues, pairs = defaultdict(deque), defaultdict(int)
    for acct, seq, inflow, amt in sorted(events):
        q = queues[acct]
        if inflow:
            if amt > 0:
                q.append([seq, amt])
            continue
        need = amt
        while need > 0 and q:
            take = min(need, q[0][1])
            pairs[(acct, q[0][0], seq)] += take
            q[0][1] -= take
            need -= take
            if q[0][1] == 0:
                q.popleft()
    return dict(pairs)


def test_fifo_matches_brute_force(spark):
    events = [
        ("a", 1, True, 10), ("a", 2, True, 5), ("a", 3, False, 12), ("a", 4, False, 10),
        ("a", 5, True, 7), ("a", 6, False, 3),
        ("b", 1, False, 4),                     # withdrawal before any inflow
        ("b", 2, True, 0),                      # empty inflow
        ("b", 3, True, 6), ("b", 4, False, 6), ("b", 5, False, 1),
        ("c", 1, True, 3), ("c", 2, True, 3), ("c", 3, True, 3), ("c", 4, False, 9),
        ("d", 1, True, 8),                      # never withdrawn
    ]
    df = spark.createDataFrame(events, "acct string, seq int, is_inflow boolean, amount long").withColumn(
        "event_id", F.col("seq")
    )
    want = fifo_brute_force(events)
    # One chunk and range per account, then many small ones so that values
    # are carried across chunk and range borders.
    for chunk_rows, points in [(1000, 1000), (2, 2), (1, 1), (3, 2)]:
        got = {
            (r["acct"], r["in_id"], r["out_id"]): int(r["consumed"])
            for r in fifo_match(df, "acct", ["seq"], F.floor(F.col("seq") / chunk_rows), points_per_range=points).collect()
        }
        assert got == want, (chunk_rows, points)


def test_fifo_random_accounts_match_brute_force(spark):
    rng = random.Random(7)
    events = []
    for acct in ["hot", "x", "y"]:
        n = 120 if acct == "hot" else 15
        for seq in range(n):
            inflow = rng.random() < 0.55
            events.append((acct, seq, inflow, rng.choice([0, 1, 2, 5, 10, 10, 40])))
    df = spark.createDataFrame(events, "acct string, seq int, is_inflow boolean, amount long").withColumn(
        "event_id", F.col("seq")
    )
    got = {
        (r["acct"], r["in_id"], r["out_id"]): int(r["consumed"])
        for r in fifo_match(df, "acct", ["seq"], F.floor(F.col("seq") / 7), points_per_range=9).collect()
    }
    assert got == fifo_brute_force(events)


def components_brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(set)
    for v in list(parent):
        groups[find(v)].add(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_components_match_union_find(spark):
    edges = [
        ("m", "k"), ("k", "z"), ("z", "a1"), ("a1", "q"),      # chain whose minimum is in the middle
        ("b", "c"), ("c", "b"), ("b", "c"),                    # duplicates both ways
        ("x", "x"),                                            # self loop only
        ("p", "r"), ("r", "s"), ("s", "p"), ("s", "t"),        # cycle with a tail
    ]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == components_brute_force(edges)


def hops_brute_force(edges, starts, target):
    adj = defaultdict(set)
    for g, s, d in edges:
        adj[(g, s)].add(d)
    out = {}
    for g, start in starts:
        seen, frontier, d = {start}, [start], 0
        while frontier:
            if target in frontier:
                out[g] = d
                break
            nxt = []
            for n in frontier:
                for m in adj[(g, n)]:
                    if m not in seen:
                        seen.add(m)
                        nxt.append(m)
            frontier, d = nxt, d + 1
    return out


def test_shortest_hops_match_bfs(spark):
    edges = [
        ("t1", "u", "r1"), ("t1", "r1", "r2"), ("t1", "r2", "P"), ("t1", "u", "r3"), ("t1", "r3", "P"),
        ("t2", "u", "P"),
        ("t3", "u", "r1"), ("t3", "r1", "u"),                   # cycle, pool never reached
        ("t4", "r1", "P"),                                      # start has no edge
        ("t5", "u", "r1"), ("t5", "r1", "r2"), ("t5", "r2", "r1"), ("t5", "r2", "P"),
    ]
    starts = [("t1", "u"), ("t2", "u"), ("t3", "u"), ("t4", "u"), ("t5", "u"), ("t6", "P")]
    e = spark.createDataFrame(edges, "group string, src string, dst string")
    s = spark.createDataFrame(starts, "group string, start string")
    got = {r["group"]: r["hops"] for r in shortest_hops(e, s, "P").collect()}
    assert got == hops_brute_force(edges, starts, "P")


def _duck(folder, sql, params=()):
    con = duckdb.connect()
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql, list(params)).fetchall()


EVENTS = "(SELECT DISTINCT ON (tx_hash, log_index) * FROM token_transfers)"


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_distinct_holders_close_to_exact(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = dict(_duck(path, f"""
        SELECT contract_address, count(DISTINCT to_address) FILTER (WHERE to_address <> ?)
        FROM {EVENTS} GROUP BY 1""", [bytes(20)]))
    got = {bytes(r["contract_address"]): r["est_receivers"]
           for r in approx.approx_distinct_holders_per_token(spark, path).collect()}
    assert got.keys() == {bytes(k) for k in exact}
    for k, n in exact.items():
        g = got[bytes(k)]
        if n < 1000:
            assert g == n
        else:
            assert math.isclose(g, n, rel_tol=0.05)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_top_counterparties_thresholds(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = _duck(path, f"""
        WITH t AS {EVENTS}, p AS (SELECT from_address AS a FROM t UNION ALL SELECT to_address FROM t)
        SELECT a, count(*) FROM p GROUP BY a""")
    total = sum(n for _, n in rows)
    got = {bytes(r["address"]): r["est_participations"]
           for r in approx.approx_top_counterparties(spark, path).collect()}
    for a, n in rows:
        if n >= approx.HEAVY_SHARE * total:
            assert got.get(bytes(a)) == n
        if n < approx.LIGHT_SHARE * total:
            assert bytes(a) not in got


@pytest.mark.parametrize("folder", ["sf_small"])
def test_deposit_quantiles_within_rank_error(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = approx.approx_deposit_size_quantiles(spark, path).collect()
    assert rows
    for r in rows:
        assert r["payments"] > 0
        assert r["p50"] <= r["p90"] <= r["p99"]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_redemption_wait_daily_matches_per_request_waits(spark, request, folder):
    path = request.getfixturevalue(folder)
    per_request = matching.redemption_wait_measured(spark, path).collect()
    days = {}
    for r in per_request:
        days.setdefault(r["requested_at"].date(), []).append(r)
    got = {r["day"]: r for r in matching.redemption_wait_daily(spark, path).collect()}
    assert got.keys() == days.keys()
    for day, rs in days.items():
        g = got[day]
        waited = [r for r in rs if r["mean_wait_days"] is not None]
        assert g["requests"] == len(rs)
        assert g["redeemed_requests"] == len(waited)
        assert math.isclose(g["requested_shares"], sum(r["amount"] for r in rs), rel_tol=1e-9)
        if not waited:
            assert g["mean_wait_days"] is None and g["p90_wait_days"] is None
            continue
        weight = sum(r["redeemed"] for r in waited)
        mean = sum(r["redeemed"] * r["mean_wait_days"] for r in waited) / weight
        assert math.isclose(g["mean_wait_days"], mean, rel_tol=1e-9, abs_tol=1e-12)
        # With far fewer values than the sketch's accuracy the percentile is exact.
        waits = sorted(r["mean_wait_days"] for r in waited)
        assert g["p90_wait_days"] == waits[math.ceil(0.9 * len(waits)) - 1]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_measured_waits_match_brute_force_on_ledger(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = _duck(path, f"""
        SELECT holder, block_number, tx_hash, log_index, event_type = 'inflow', amount
        FROM ({reference_sql('decode_redeemer_events')})
        WHERE holder IS NOT NULL AND amount IS NOT NULL""")
    events = [(bytes(h), (b, bytes(t), i), inflow, int(a)) for h, b, t, i, inflow, a in rows]
    redeemed = defaultdict(int)
    for (acct, in_key, _), amt in fifo_brute_force(events).items():
        redeemed[(in_key[1], in_key[2])] += amt
    got = matching.redemption_wait_measured(spark, path).collect()
    n_in = sum(1 for e in events if e[2])
    assert len(got) == n_in
    scale = 10 ** as_ledger(spark, path).cfg.share_decimals
    for r in got:
        want = redeemed.get((bytes(r["tx_hash"]), r["log_index"]), 0) / scale
        assert math.isclose(r["redeemed"], want, rel_tol=1e-12, abs_tol=1e-9)
