"""What the open loans are still worth to the pool, learned from closed loans.

The agreed terms say what a loan pays if it runs to the end, but not what repaying it
early costs: there is no payoff formula.  The ledger does hold every loan's principal (the stablecoin the
pool paid out in the loan's opening transaction), every pay-down, and, for
loans repaid early, the stablecoin that closed them.  From the early
repayments the jobs below learn one number, the share of a pay-down that
retires principal: for a repaid loan it is

    (principal - payoff) / paid before closing

and the jobs take its median over all early-repaid loans with pay-downs,
which one odd loan cannot move.  Each open loan is then valued at

    payoff = clamp(principal - share * paid, 0, principal)
    still due = payoff / share

that is, what early repayment would collect today, and the pay-downs that
would retire the same principal at the pace the loans have paid so far.

Everything is per-loan DataFrame work keyed by loan id; the learned share is
a single approximate-median aggregate over the closed loans, fetched to the
driver as one number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import scale_amount
from ledgerlens.functions.words import call_arg, word_value
from ledgerlens.operators.flows import first_by
from ledgerlens.operators.selection import select_calls, select_transfers
from ledgerlens.plans import reports as R
from ledgerlens.plans.loans import early_repay_payments, loan_lifecycle
from ledgerlens.plans.servicing import open_loans
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"
# Relative error of the approximate median (1 / accuracy).
MEDIAN_ACCURACY = 10_000


def mint_principal(ledger: Ledger) -> DataFrame:
    """Per loan id: stablecoin the pool paid out in its mint transactions.

    Like the collateral of a loan, the outflow is summed per transaction
    before it meets the mints, and ids minted in one transaction each get
    the whole sum.
    """
    cfg = ledger.cfg
    mints = R.loan_mints(ledger).select("tx_hash", F.col("token_id").alias("nft_id"))
    out = select_transfers(ledger.tokens, cfg.stable, sender=cfg.pool).join(
        mints.select("tx_hash").distinct(), "tx_hash", "left_semi"
    )
    per_tx = ledger.distinct(out).groupBy("tx_hash").agg(F.sum("value").cast(DEC).alias("tx_units"))
    return mints.join(per_tx, "tx_hash").groupBy("nft_id").agg(
        F.sum("tx_units").cast(DEC).alias("principal_units")
    )


def early_payoffs(ledger: Ledger) -> DataFrame:
    """Per loan id: stablecoin paid into the pool by the caller of its first
    successful early-repay call (NULL when that call moved no stablecoin)."""
    cfg = ledger.cfg
    calls = select_calls(ledger.txs, cfg.pool, cfg.value("early_repay"), succeeded=True).select(
        word_value(call_arg("data", 0)).alias("nft_id"), "tx_hash", "block_time"
    ).where(F.col("nft_id").isNotNull())
    first = first_by(calls, ["nft_id"], [F.col("block_time"), F.col("tx_hash")], ["tx_hash"])
    paid = early_repay_payments(ledger).groupBy("tx_hash").agg(F.sum("value").cast(DEC).alias("payoff_units"))
    return first.join(paid, "tx_hash", "left").select("nft_id", "payoff_units")


def loan_values(spark: SparkSession, source) -> DataFrame:
    """Per loan id: status, principal, paid and early payoff, in whole stablecoin."""
    ledger = as_ledger(spark, source)
    d = ledger.cfg.stable_decimals
    life = loan_lifecycle(spark, ledger).select("nft_id", "status", "paid_usdc", "payments")
    return (
        life.join(mint_principal(ledger), "nft_id", "left")
        .join(early_payoffs(ledger), "nft_id", "left")
        .select(
            "nft_id", "status", "payments", "paid_usdc",
            scale_amount("principal_units", d).alias("principal_usdc"),
            scale_amount("payoff_units", d).alias("payoff_usdc"),
        )
    )


def principal_share(values: DataFrame) -> tuple[float | None, int]:
    """Median share of a pay-down that retired principal, over early-repaid
    loans with pay-downs, a known principal and a payoff; and how many such
    loans there were.  The share is NULL when there were none."""
    train = values.where(
        (F.col("status") == "repaid")
        & (F.col("paid_usdc") > 0)
        & (F.col("principal_usdc") > 0)
        & F.col("payoff_usdc").isNotNull()
    ).select(((F.col("principal_usdc") - F.col("payoff_usdc")) / F.col("paid_usdc")).alias("share"))
    row = train.agg(
        F.percentile_approx("share", 0.5, MEDIAN_ACCURACY).alias("share"), F.count(F.lit(1)).alias("n")
    ).first()
    return row["share"], row["n"]


def learned_share(share: float | None) -> float:
    """The share used for valuation: the learned median clamped to (0, 1],
    or 1 when nothing could be learned (every paid unit counted as principal,
    the smallest payoff the payments allow)."""
    return 1.0 if share is None or share <= 0 else min(float(share), 1.0)


def value_open_loans(values: DataFrame, share: float, support: int) -> DataFrame:
    """Per open loan in ``values``: principal, paid, and the early payoff and
    remaining pay-downs implied by the principal share ``share``."""
    p, paid = F.col("principal_usdc"), F.col("paid_usdc")
    # greatest() skips NULLs, so an unknown principal is kept NULL explicitly.
    payoff = F.when(p.isNotNull(), F.greatest(F.least(p - F.lit(share) * paid, p), F.lit(0.0)))
    return values.where(F.col("status") == "open").select(
        "nft_id", "payments", "paid_usdc", "principal_usdc",
        payoff.alias("est_payoff_usdc"),
        (payoff / F.lit(share)).alias("est_still_due_usdc"),
        F.lit(share).alias("principal_share"),
        F.lit(support).cast("bigint").alias("learned_from_loans"),
    )


def open_loan_outlook(spark: SparkSession, source) -> DataFrame:
    """Per open loan: principal, paid, and the estimated early payoff and
    remaining pay-downs, with the learned principal share and its support.

    A loan whose principal is unknown (no stablecoin left the pool when it
    was minted) has NULL estimates.
    """
    ledger = as_ledger(spark, source)
    values = loan_values(spark, ledger).cache()
    share, support = principal_share(values)
    return value_open_loans(values, learned_share(share), support)


def ledger_now(ledger: Ledger) -> F.Column:
    """The newest successful call to the pool: "today" in ledger time."""
    cfg = ledger.cfg
    t = select_calls(ledger.txs, cfg.pool, succeeded=True).agg(F.max("block_time")).first()[0]
    return F.lit(t).cast("timestamp")


def inflow_if_all_repaid_early(spark: SparkSession, source) -> DataFrame:
    """Total stablecoin the pool would collect if every open loan were repaid
    early now: one row with the open loans, their principal and pay-downs,
    and the summed estimated payoff."""
    ledger = as_ledger(spark, source)
    o = open_loan_outlook(spark, ledger)
    return o.agg(
        F.count(F.lit(1)).alias("open_loans"),
        F.count("principal_usdc").alias("loans_with_principal"),
        F.coalesce(F.sum("principal_usdc"), F.lit(0.0)).alias("principal_usdc"),
        F.coalesce(F.sum("paid_usdc"), F.lit(0.0)).alias("paid_usdc"),
        F.coalesce(F.sum("est_payoff_usdc"), F.lit(0.0)).alias("inflow_usdc"),
        F.max("principal_share").alias("principal_share"),
        F.max("learned_from_loans").alias("learned_from_loans"),
    ).select(ledger_now(ledger).alias("as_of"), "*")


def payments_still_due(spark: SparkSession, source) -> DataFrame:
    """What the open loans still owe by their agreed terms: one row with the
    open loans, those without terms (which add nothing) and the amount.  A loan
    paid beyond its schedule owes nothing and lowers no other loan's debt."""
    ledger = as_ledger(spark, source)
    due = F.when(F.col("agreed").isNotNull(), F.greatest(F.col("agreed") - F.col("paid"), F.lit(0)))
    return open_loans(ledger).agg(
        F.count(F.lit(1)).alias("open_loans"),
        F.count(F.when(F.col("agreed").isNull(), 1)).alias("loans_without_terms"),
        F.coalesce(scale_amount(F.sum(due), ledger.cfg.stable_decimals), F.lit(0.0)).alias("still_due_usdc"),
    )
