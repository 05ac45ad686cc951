"""Open-loan valuation and default risk: hand-built rows checked against plain
Python, a held-out check of the model, and whole-ledger sanity runs."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import loans, outlook, risk
from ledgerlens.sources.ledger import as_ledger

VALUES_SCHEMA = (
    "nft_id long, status string, payments bigint, paid_usdc double, "
    "principal_usdc double, payoff_usdc double"
)


def test_principal_share_is_median_of_early_repaid(spark):
    rows = [
        (1, "repaid", 2, 100.0, 1000.0, 910.0),   # share 0.9
        (2, "repaid", 1, 50.0, 500.0, 455.0),     # share 0.9
        (3, "repaid", 4, 200.0, 400.0, 200.0),    # share 1.0
        (4, "repaid", 0, 0.0, 300.0, 300.0),      # no pay-downs: not used
        (5, "repaid", 3, 30.0, None, 10.0),       # unknown principal: not used
        (6, "repaid", 3, 30.0, 90.0, None),       # no payoff seen: not used
        (7, "defaulted", 1, 10.0, 100.0, None),   # not early-repaid
        (8, "open", 2, 40.0, 100.0, None),
    ]
    df = spark.createDataFrame(rows, VALUES_SCHEMA)
    share, n = outlook.principal_share(df)
    assert n == 3
    assert math.isclose(share, statistics.median_low([0.9, 0.9, 1.0]), rel_tol=1e-9)


def test_principal_share_without_training_loans(spark):
    df = spark.createDataFrame([(1, "open", 1, 10.0, 100.0, None)], VALUES_SCHEMA)
    share, n = outlook.principal_share(df)
    assert share is None and n == 0
    assert outlook.learned_share(share) == 1.0
    assert outlook.learned_share(1.7) == 1.0
    assert outlook.learned_share(-0.2) == 1.0


def test_open_loan_values_match_plain_python(spark):
    rows = [
        (1, "open", 2, 40.0, 100.0, None),
        (2, "open", 0, 0.0, 80.0, None),
        (3, "open", 9, 500.0, 100.0, None),   # paid more than principal: payoff 0
        (4, "open", 1, 10.0, None, None),     # principal unknown: NULL estimates
        (5, "repaid", 1, 10.0, 50.0, 40.0),   # closed: not valued
    ]
    share = 0.8
    got = {
        int(r["nft_id"]): r
        for r in outlook.value_open_loans(spark.createDataFrame(rows, VALUES_SCHEMA), share, 7).collect()
    }
    assert sorted(got) == [1, 2, 3, 4]
    for nft, status, _, paid, principal, _ in rows:
        if status != "open":
            continue
        r = got[nft]
        if principal is None:
            assert r["est_payoff_usdc"] is None and r["est_still_due_usdc"] is None
            continue
        payoff = max(min(principal - share * paid, principal), 0.0)
        assert math.isclose(r["est_payoff_usdc"], payoff, abs_tol=1e-9)
        assert math.isclose(r["est_still_due_usdc"], payoff / share, abs_tol=1e-9)
        assert r["learned_from_loans"] == 7


def _features(spark, rows):
    cols = ", ".join(f"{c} double" for c in risk.FEATURES)
    return spark.createDataFrame(rows, f"label double, {cols}")


def test_default_model_ranks_held_out_loans(spark):
    # Made-up loans for the test: defaults are behind and have paid little.
    def loan(i, bad):
        j = (i % 5) / 10.0
        if bad:
            return (1.0, 2.0 + j, 0.0, 0.1 * j, 60.0 + 5 * i, 10.0 + j)
        return (0.0, j, j / 2, 0.2 + j, 50.0 + 7 * i, 10.0 + j)

    train = [loan(i, i % 4 == 0) for i in range(40)]
    held = [loan(i, i % 4 == 0) for i in range(40, 60)]
    model = risk.fit_default_model(_features(spark, train))
    scored = model.transform(_features(spark, held)).select(
        "label", F.col("probability").alias("p")
    ).collect()
    bad = [r["p"][1] for r in scored if r["label"] == 1.0]
    good = [r["p"][1] for r in scored if r["label"] == 0.0]
    assert bad and good
    assert min(bad) > max(good)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_features_stop_at_the_close(spark, request, folder):
    path = request.getfixturevalue(folder)
    feats = {int(r["nft_id"]): r for r in risk.loan_history(spark, path).where("is_last").collect()}
    life = {int(r["nft_id"]): r for r in loans.loan_lifecycle(spark, path).collect()}
    assert feats.keys() == life.keys()
    for nft, f in feats.items():
        lf = life[nft]
        assert f["status"] == lf["status"]
        assert f["label"] == {"defaulted": 1.0, "repaid": 0.0}.get(lf["status"])
        assert f["payments"] <= lf["payments"]
        if lf["status"] == "open":
            assert f["payments"] == lf["payments"]
        assert f["age_days"] >= 0 and f["days_since_payment"] >= 0
        assert f["days_since_payment"] <= f["age_days"] + 1e-9


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_whole_ledger_estimates(spark, request, folder):
    path = request.getfixturevalue(folder)
    per_loan = outlook.open_loan_outlook(spark, path).collect()
    total = outlook.inflow_if_all_repaid_early(spark, path).collect()
    due = outlook.payments_still_due(spark, path).collect()
    assert len(total) == 1 and len(due) == 1
    assert total[0]["open_loans"] == len(per_loan) == due[0]["open_loans"]
    want = sum(r["est_payoff_usdc"] or 0.0 for r in per_loan)
    assert math.isclose(total[0]["inflow_usdc"], want, rel_tol=1e-9, abs_tol=1e-6)
    for r in per_loan:
        if r["principal_usdc"] is not None:
            assert 0.0 <= r["est_payoff_usdc"] <= r["principal_usdc"] + 1e-9

    scores = risk.loan_default_risk_scores(spark, path).collect()
    assert sorted(int(r["nft_id"]) for r in scores) == sorted(int(r["nft_id"]) for r in per_loan)
    probs = [r["default_probability"] for r in scores]
    assert all(p is None or 0.0 <= p <= 1.0 for p in probs)
    known = [p for p in probs if p is not None]
    assert known == sorted(known, reverse=True)


def _pairwise_auc(held):
    """Share of (default, repaid) pairs ranked right; ties count half."""
    pos = [p for p, y in held if y == 1.0]
    neg = [p for p, y in held if y == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir", "sf_medium"])
@pytest.mark.parametrize("share", [0.3, 0.5])
def test_backtest_matches_pairwise_count(spark, request, folder, share):
    path = request.getfixturevalue(folder)
    t = risk.backtest_cutoff(spark, path, share)
    got = risk.loan_default_backtest(spark, path, share).collect()
    assert len(got) == 1
    g = got[0]
    assert g["as_of"] == t
    life = loans.loan_lifecycle(spark, path).collect()
    closes = [min(x for x in (r["early_repaid_at"], r["defaulted_at"]) if x is not None)
              for r in life if r["status"] != "open"]
    # Only loans that closed before the cut-off train the model.
    assert g["trained_on_loans"] == sum(1 for c in closes if c < t)
    # Loans open at the cut-off are the ones scored; nothing later leaks in.
    opened_before = {int(r["nft_id"]) for r in life if r["opened_at"] < t}
    closed_before = {int(r["nft_id"]) for r in life if r["status"] != "open"
                     and min(x for x in (r["early_repaid_at"], r["defaulted_at"]) if x is not None) < t}
    scored = risk.scored_as_of(spark, as_ledger(spark, path), t).collect()
    assert {int(r["nft_id"]) for r in scored} == opened_before - closed_before
    held = [(r["default_probability"], 1.0 if r["outcome"] == "defaulted" else 0.0)
            for r in scored if r["outcome"] in ("defaulted", "repaid")]
    assert g["held_out_loans"] == len(held)
    assert g["held_out_defaults"] == sum(y for _, y in held)
    if held:
        brier = sum((p - y) ** 2 for p, y in held) / len(held)
        assert math.isclose(g["brier_score"], brier, rel_tol=1e-9, abs_tol=1e-12)
    want = _pairwise_auc(held)
    if want is None:
        assert g["auc"] is None
    else:
        assert math.isclose(g["auc"], want, rel_tol=1e-9)
