"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

LEDGER_TABLES = ("chain_txs", "loan_terms", "event_logs", "token_transfers", "nft_transfers", "protocol_registry")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    return v


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, cols, oracle_rows, key=None, ordered=False):
    got = [tuple(norm(r[c]) for c in cols) for r in spark_rows]
    want = [tuple(norm(v) for v in r) for r in oracle_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        # Sort on the exact columns first so float noise cannot reorder rows.
        sample = got[0] if got else ()
        exact = [i for i, x in enumerate(sample) if not isinstance(x, float)]
        rest = [i for i in range(len(cols)) if i not in exact]
        idx = [cols.index(k) for k in key] if key else exact + rest
        sk = lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx))
        got, want = sorted(got, key=sk), sorted(want, key=sk)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert close(a, b), f"column {c}: {a!r} != {b!r} in {g} vs {w}"
