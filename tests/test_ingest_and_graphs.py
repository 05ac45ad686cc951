"""Ingestion of bad rows, and the graph queries against plain searches."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from ledgerlens.plans import matching, reports
from ledgerlens.sources.ingest import KEYS, ingest_ledger
from ledgerlens.sources.ledger import load_ledger
from ledgerlens.sources.schemas import SCHEMAS

BLOCK = 30_000_000
TIME = datetime(2025, 4, 1, tzinfo=timezone.utc) + timedelta(seconds=2 * 1_000_000)
KEY, PARTY = b"\x01" * 32, b"\x02" * 20


def _rows(table):
    """A good row, and made-up bad ones by the reason they should be turned away for."""
    if table == "chain_txs":
        good = dict(tx_hash=KEY, block_number=BLOCK, block_time=TIME, from_address=PARTY, to_address=None, value=Decimal(0), gas_used=1, success=True, data=b"")
        bad = {"bad_tx_hash": dict(tx_hash=b"x"), "bad_from_address": dict(from_address=None), "bad_to_address": dict(to_address=b"x")}
    else:
        good = dict(tx_hash=KEY, log_index=0, block_number=BLOCK, block_time=TIME, contract_address=PARTY)
        bad = {"bad_tx_hash": dict(tx_hash=None), "bad_log_index": dict(log_index=-1), "bad_contract_address": dict(contract_address=b"")}
        if table == "event_logs":
            good |= dict(topic0=KEY, topic1=None, topic2=None, topic3=None, data=b"")
            bad |= {f"bad_topic{i}": {f"topic{i}": b"x"} for i in range(4)}
        else:
            amount = "value" if table == "token_transfers" else "token_id"
            good |= {"from_address": PARTY, "to_address": PARTY, amount: Decimal(5)}
            bad |= {"bad_from_address": dict(from_address=b"x"), "bad_to_address": dict(to_address=None), f"bad_{amount}": {amount: Decimal(-1)}}
    return good, bad | {"bad_block_time": dict(block_time=TIME + timedelta(seconds=1))}


def test_bad_rows_are_set_aside_with_their_reason(spark, scratch_dir, sf_tiny):
    for table in KEYS:
        good, bad = _rows(table)
        rows = [good, good, *[good | change for change in bad.values()]]
        names = SCHEMAS[table].fieldNames()
        spark.createDataFrame([tuple(r[n] for n in names) for r in rows], SCHEMAS[table]).write.parquet(f"{scratch_dir}/raw/{table}")
    spark.read.parquet(f"{sf_tiny}/protocol_registry.parquet").write.parquet(f"{scratch_dir}/raw/protocol_registry")
    out = ingest_ledger(spark, f"{scratch_dir}/raw", f"{scratch_dir}/clean")
    for table in KEYS:
        kept = spark.read.parquet(f"{out}/{table}").collect()
        assert len(kept) == 1 and str(kept[0]["block_date"]) == "2025-04-24"
        reasons = [r[0] for r in spark.read.parquet(f"{out}/quarantine/{table}").select("reject_reason").collect()]
        assert sorted(reasons) == sorted(_rows(table)[1])


def test_reports_over_an_ingested_ledger_are_the_same(spark, scratch_dir, sf_tiny):
    clean = load_ledger(spark, ingest_ledger(spark, sf_tiny, f"{scratch_dir}/clean"), unique_events=True)
    assert reports.deposits_daily(spark, clean).collect() == reports.deposits_daily(spark, sf_tiny).collect()


@pytest.mark.parametrize("name", ["sf_small", "odd_dir"])
def test_linked_wallets(spark, request, name):
    folder = request.getfixturevalue(name)
    ledger = load_ledger(spark, folder)
    own = {bytes(20), *ledger.cfg.registry_addresses()}
    links = defaultdict(set)
    for r in ledger.tokens.collect():
        a, b = bytes(r["from_address"]), bytes(r["to_address"])
        if r["contract_address"] == ledger.cfg.pool and a != b and not {a, b} & own:
            links[a].add(b)
            links[b].add(a)
    want, seen = {}, set()
    for start in sorted(links):
        if start not in seen:
            group, queue = {start}, [start]
            while queue:
                new = links[queue.pop()] - group
                group |= new
                queue += new
            seen |= group
            want |= {a: (start, len(group)) for a in group}
    got = {bytes(r["address"]): (bytes(r["component_id"]), r["component_size"]) for r in matching.wallet_link_components(spark, folder).collect()}
    assert got == want and want


def test_collateral_hops(spark, sf_small):
    ledger = load_ledger(spark, sf_small)
    cfg = ledger.cfg
    moves = defaultdict(dict)
    for r in ledger.tokens.collect():
        if r["contract_address"] == cfg.collateral:
            moves[bytes(r["tx_hash"])][r["log_index"]] = (r["from_address"], r["to_address"], int(r["value"]))
    want = {}
    for r in ledger.txs.where("success").collect():
        if r["to_address"] in (cfg.pool, cfg.router) and bytes(r["data"])[:4] == cfg.value("open_loan"):
            edges = list(moves[bytes(r["tx_hash"])].values())
            reached, hops = {r["from_address"]}, 0
            while cfg.pool not in reached:
                further = reached | {b for a, b, _ in edges if a in reached}
                if further == reached:
                    hops = None
                    break
                reached, hops = further, hops + 1
            want[bytes(r["tx_hash"])] = (hops, sum(v for _, b, v in edges if b == cfg.pool) / 1e8, len(edges))
    got = {bytes(r["tx_hash"]): (r["hops"], r["delivered_btc"], r["collateral_transfers"]) for r in matching.collateral_hop_paths(spark, sf_small).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k][0] == want[k][0] and got[k][1:] == pytest.approx(want[k][1:]) for k in want)
