"""Reports over hand-made ledgers, with rows worked out by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ledgerlens.plans import approx, loans, outlook, reports
from ledgerlens.plans.refresh import refresh_reports
from ledgerlens.sources.ingest import ingest_nft_transfers
from tests.ledger_book import START, Book, payment, share_move, word


def rows(df):
    """Rows as tuples; days as month-day text."""
    short = lambda v: v.strftime("%m-%d") if isinstance(v, (date, datetime)) else v
    return [tuple(short(v) for v in r) for r in df.collect()]


def close(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and list(map(float, g[1:])) == pytest.approx(list(map(float, w[1:])), rel=1e-9)


def test_inflow_split(spark):
    b = Book()
    b.tx("06-01 23:59:59", "paydown", tokens=[("stable", "a", "pool", 100)])
    b.tx("06-01", "deposit", tokens=[("stable", "a", "pool", 50)])
    b.tx("06-02 00:00:00", "paydown", to="router", tokens=[("stable", "router", "pool", 20), ("stable", "a", "pool", 5)])
    b.tx("06-03", to="router", tokens=[("stable", "router", "pool", 7), ("stable", "pool", "a", 9), ("collateral", "a", "pool", 1)])
    b.tx("06-03", recorded=False, tokens=[("stable", "a", "pool", 1000)])
    ledger = b.ledger(spark)
    close(rows(reports.inflow_split_daily(spark, ledger)), [("06-03", 7, 0, 1, 0), ("06-02", 25, 25, 2, 2), ("06-01", 150, 100, 2, 1)])
    close(rows(reports.inflow_split_weekly(spark, ledger)), [("06-02", 32, 25, 3, 2), ("05-26", 150, 100, 2, 1)])


def test_deposits_pair_payments_with_mints(spark):
    b = Book()
    b.tx("06-01", "deposit", tokens=[("stable", "a", "pool", 100), ("pool", "zero", "a", 99)])
    b.tx("06-02", "deposit", tokens=[("stable", "a", "pool", 30), ("stable", "a", "pool", 20), ("pool", "zero", "a", 30), ("pool", "zero", "a", 20)])
    b.tx("06-02", "deposit", tokens=[("stable", "a", "pool", 70), ("pool", "zero", "b", 70)])
    b.tx("06-03", "deposit", to="router", tokens=[("stable", "a", "pool", 10), ("pool", "zero", "a", 10)])
    close(rows(reports.deposits_daily(spark, b.ledger(spark))), [("06-02", 100, 200, 4), ("06-01", 100, 100, 1)])


def test_early_repayments(spark):
    b = Book()
    b.tx("06-01", "early_repay", 1, tokens=[("stable", "a", "pool", 600), ("stable", "a", "pool", 400), ("collateral", "pool", "a", "0.01234567"), ("collateral", "pool", "b", "0.5")])
    b.tx("06-02", "early_repay", 2, tokens=[("other", "a", "b", 1)])
    b.tx("06-03", "early_repay", 3)
    b.tx("06-04", "early_repay", 4, tokens=[("stable", "a", "pool", 250), ("collateral", "pool", "a", "0.005")])
    want = [("06-04", 250, 0.005, 1250, 0.01734567), ("06-02", 0, 0, 1000, 0.01234567), ("06-01", 1000, 0.01234567, 1000, 0.01234567)]
    close(rows(reports.early_repayments_daily(spark, b.ledger(spark))), want)


def test_defaults_count_and_add_up_collateral(spark):
    b = Book()
    b.tx("05-01", "open_loan", nfts=[("loan_nft_a", "zero", "a", 1)], tokens=[("collateral", "a", "router", "0.5"), ("collateral", "router", "pool", "0.5")])
    b.tx("05-01", "open_loan", nfts=[("loan_nft_a", "zero", "a", 2), ("loan_nft_a", "zero", "a", 4)], tokens=[("collateral", "a", "pool", "0.25")])
    b.tx("05-01", "open_loan", nfts=[("loan_nft_b", "zero", "a", 2)], tokens=[("collateral", "a", "pool", "0.125")])
    b.tx("05-01", "open_loan", nfts=[("loan_nft_a", "a", "b", 3)], tokens=[("collateral", "a", "pool", 9)])
    d1, d2, d3, d4 = (b.tx(day, "default", loan) for day, loan in (("06-01", 1), ("06-01", 2), ("06-02", 3), ("06-03", 1)))
    got = rows(reports.defaulted_loans(spark, b.ledger(spark)))
    want = [("06-03", 1, 1, d4, 4, 2.375), ("06-02", 3, 0, d3, 3, 1.375), ("06-01", 1, 1, d1, 2, 1.375), ("06-01", 2, 0.375, d2, 2, 1.375)]
    assert [tuple(map(lambda v: float(v) if isinstance(v, Decimal) else v, r)) for r in got[:2] + sorted(got[2:], key=lambda r: r[1])] == want


def test_redemption_queue(spark):
    b = Book()
    log = lambda event, amount: ("redeemer", event, [word(1), word(amount * 10**6)], b"")
    b.tx("05-31", logs=[log("inflow", 999)], block=START["redeemer"] - 1)
    b.tx("06-01", logs=[log("inflow", 100)], block=START["redeemer"])
    b.tx("06-02", logs=[log("inflow", 25), log("inflow", 25), log("withdrawal", 30)])
    b.tx("06-05", logs=[log("withdrawal", 160)])
    want = [("06-05", 0, 160, -40, -0.25), ("06-02", 50, 30, 120, 4), ("06-01", 100, 0, 100, None)]
    assert rows(reports.redemption_queue_daily(spark, b.ledger(spark))) == want
    labelled = reports.redemption_queue_labelled(spark, b.ledger(spark))
    assert labelled.columns == ["day", "Volume Deposited (Inflow)", "Volume Redeemed (Withdrawals)", "Amounts Waiting for Redemptions", "Est. Avg Waiting Time (Days)"]
    assert rows(labelled) == want


def test_apr_on_sparse_days(spark):
    b = Book()
    b.tx("05-31", logs=[share_move("zero", "a", 999)], block=START["pool"] - 1)
    b.tx("06-01", logs=[share_move("zero", "a", 36500)])
    b.tx("06-02", logs=[payment(1, 100), payment(2, 200), share_move("a", "b", 5)])
    b.tx("06-03", logs=[payment(1, 300)])
    b.tx("08-01", logs=[payment(1, 600), share_move("a", "zero", 18250)])
    got = {r[0]: r for r in rows(reports.pool_apr_daily(spark, b.ledger(spark)))}
    want = {"06-01": (0, 36500, 0), "06-02": (300, 36500, 1), "06-03": (300, None, 0), "08-01": (600, 18250, 8)}
    means = {"06-01": 0, "06-02": 1 / 2, "06-03": 1 / 3, "08-01": 9 / 4}
    assert got.keys() == want.keys()
    for day, r in got.items():
        for v in want[day]:
            assert any(x == v or (x is not None and v is not None and float(x) == pytest.approx(v)) for x in r[1:])
        assert r[-3:] == pytest.approx((means[day],) * 3)


def test_apr_means_over_seventy_days(spark):
    b, first = Book(), datetime(2025, 6, 1)
    for i in range(70):
        b.tx(f"{first + timedelta(days=i):%m-%d}", logs=[payment(1, 300), share_move("a", "b", 1), *([share_move("zero", "a", 36500)] if i == 0 else [])])
    got = rows(reports.pool_apr_daily(spark, b.ledger(spark)))[::-1]
    assert got[34][-3:] == pytest.approx((209 / 7, 20, 123 / 7)) and got[69][-3:] == pytest.approx((30, 30, 161 / 6))


def test_newest_logs(spark):
    b = Book()
    for i in range(1, 61):
        k = 11 if i == 10 else i
        b.tx(f"06-01 00:{k // 60:02}:{k % 60:02}", logs=[payment(1, i)], block=k, name=word(i))
    b.tx("06-02", logs=[("redeemer", "inflow", [], b"")])
    got = reports.latest_contract_logs(spark, b.ledger(spark)).collect()
    assert [r["tx_hash"] for r in got] == [word(i) for i in range(60, 10, -1)]


def loan_ledger(spark):
    """Loan 7 is minted in both collections by one transaction and has one payment
    before the reports' first block; loan 8 is overpaid; 9 has no terms; 5 ended."""
    b = Book()
    both = [("loan_nft_a", "zero", "a", 7), ("loan_nft_b", "zero", "a", 7)]
    b.tx("05-01", "open_loan", nfts=both, tokens=[("collateral", "a", "pool", 2)], logs=[payment(7, 100)], block=START["pool"] - 1)
    for loan in (5, 8, 9):
        b.tx("05-02", "open_loan", nfts=[("loan_nft_a", "zero", "a", loan)])
    b.tx("06-01", "paydown", 7, logs=[payment(7, 50), payment(8, 5000)])
    b.tx("06-02", "default", 5)
    b.tx("06-03", "default", 7, success=False)
    terms = [(i, Decimal(900 * 10**6), 500, 30, 10, Decimal(100 * 10**6)) for i in (5, 7, 8, 77)]
    return b.ledger(spark, terms)


def test_loans_count_a_transaction_once_and_every_payment(spark):
    ledger = loan_ledger(spark)
    loan = {int(r["nft_id"]): r for r in loans.loan_lifecycle(spark, ledger).collect()}
    assert (loan[7]["collateral_btc"], loan[7]["paid_usdc"], loan[7]["payments"], loan[7]["status"]) == (2, 150, 2, "open")
    assert loan[5]["status"] == "defaulted"


def test_debt_of_open_loans(spark):
    assert [tuple(r) for r in outlook.payments_still_due(spark, loan_ledger(spark)).collect()] == [(3, 1, 850.0)]
    assert [tuple(r) for r in outlook.payments_still_due(spark, Book().ledger(spark)).collect()] == [(0, 0, 0.0)]


def test_distinct_counts_are_exact_while_small(spark, sf_small):
    from ledgerlens.plans.holders import user_calls
    from ledgerlens.sources.ledger import load_ledger

    exact = {}
    for r in user_calls(load_ledger(spark, sf_small)).select("block_time", "from_address").collect():
        exact.setdefault(r["block_time"].date(), set()).add(bytes(r["from_address"]))
    got = approx.approx_daily_active_users(spark, sf_small)
    assert {r["est_active_users"] for r in got.collect()} <= {float(n) for n in range(1, 1000)}
    assert sum(r["est_active_users"] for r in got.collect()) == sum(map(len, exact.values()))


def test_ingesting_an_empty_table(spark, scratch_dir):
    from ledgerlens.sources.schemas import SCHEMAS

    spark.createDataFrame([], SCHEMAS["nft_transfers"]).write.parquet(f"{scratch_dir}/nft_transfers")
    assert ingest_nft_transfers(spark, scratch_dir, f"{scratch_dir}/out").count() == 0


def test_a_refresh_resumes_and_a_new_one_sees_new_data(spark, scratch_dir):
    calls = []

    def report(_, ledger):
        calls.append(1)
        return ledger.txs.select("block_number")

    def broken(*_):
        raise RuntimeError("stopped")

    b = Book()
    b.tx("06-01", "deposit")
    with pytest.raises(RuntimeError):
        refresh_reports(spark, b.ledger(spark), scratch_dir, "first", {"one": report, "two": broken})
    again = refresh_reports(spark, b.ledger(spark), scratch_dir, "first", {"one": report, "two": report}).collect()
    assert [r["rows"] for r in again] == [1, 1] and len(calls) == 2
    b.tx("06-02", "deposit")
    assert refresh_reports(spark, b.ledger(spark), scratch_dir, "second", {"one": report}).first()["rows"] == 2
