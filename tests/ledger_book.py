"""Small hand-made ledgers: transactions with their transfers and events."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlens.sources.ledger import Ledger
from ledgerlens.sources.schemas import SCHEMAS

ZERO = bytes(20)
NAMES = ["pool", "redeemer", "router", "stable", "collateral", "loan_nft_a", "loan_nft_b"]
SELECTORS = ["deposit", "paydown", "early_repay", "default", "open_loan", "withdraw", "redeem_request", "redeem_claim"]
EVENTS = ["payment", "transfer", "inflow", "withdrawal"]
DECIMALS = {"pool": 6, "stable": 6, "collateral": 8}
START = {"pool": 30_513_551, "redeemer": 36_259_651}
ADDRESS = {n: bytes([i + 1]) * 20 for i, n in enumerate(NAMES)} | {"zero": ZERO, "a": b"\xaa" * 20, "b": b"\xbb" * 20, "other": b"\xcc" * 20}
SELECTOR = {n: bytes([i + 1]) * 4 for i, n in enumerate(SELECTORS)}
EVENT = {n: bytes([i + 1]) * 32 for i, n in enumerate(EVENTS)}


def word(n: int) -> bytes:
    return int(n).to_bytes(32, "big")


def at(when: str) -> datetime:
    day, _, time = when.partition(" ")
    return datetime.fromisoformat(f"2025-{day}T{time or '12:00:00'}").replace(tzinfo=timezone.utc)


class Book:
    def __init__(self):
        self.txs, self.logs, self.tokens, self.nfts, self.n = [], [], [], [], 0

    def tx(self, when, call=None, *args, to="pool", tokens=(), nfts=(), logs=(), block=40_000_000, success=True, recorded=True, name=None):
        """One transaction.  ``tokens`` are (token, from, to, whole tokens), ``nfts``
        (collection, from, to, id), ``logs`` (contract, event, topics, data)."""
        self.n += 1
        key, time = name or word(self.n), at(when)
        if recorded:
            data = b"" if call is None else SELECTOR[call] + b"".join(map(word, args))
            self.txs.append((key, block, time, ADDRESS["a"], ADDRESS[to], Decimal(0), 21000, success, data))
        i = 0
        for token, frm, rcv, amount in tokens:
            value = Decimal(str(amount)) * 10 ** DECIMALS.get(token, 6)
            self.tokens.append((key, i, block, time, ADDRESS[token], ADDRESS[frm], ADDRESS[rcv], value.quantize(Decimal(1))))
            i += 1
        for nft, frm, rcv, token_id in nfts:
            self.nfts.append((key, i, block, time, ADDRESS[nft], ADDRESS[frm], ADDRESS[rcv], Decimal(token_id)))
            i += 1
        for contract, event, topics, data in logs:
            topics = [*topics, None, None, None][:3]
            self.logs.append((key, i, block, time, ADDRESS[contract], EVENT[event], *topics, data))
            i += 1
        return key

    def ledger(self, spark: SparkSession, terms=()) -> Ledger:
        registry = [(n, "contract", ADDRESS[n], DECIMALS.get(n), START.get(n)) for n in NAMES]
        registry += [(n, "selector", v, None, None) for n, v in SELECTOR.items()] + [(n, "event", v, None, None) for n, v in EVENT.items()]
        table = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
        return Ledger(
            txs=table("chain_txs", self.txs), logs=table("event_logs", self.logs), tokens=table("token_transfers", self.tokens),
            nfts=table("nft_transfers", self.nfts), registry=table("protocol_registry", registry), terms=table("loan_terms", list(terms)),
        )


def share_move(frm: str, to: str, amount: int):
    """A share-token transfer event of the pool, in whole shares."""
    pad = lambda n: bytes(12) + ADDRESS[n]
    return ("pool", "transfer", [pad(frm), pad(to)], word(amount * 10**6))


def payment(loan: int, amount: int):
    return ("pool", "payment", [word(loan)], word(amount * 10**6))
