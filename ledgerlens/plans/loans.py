"""Loan-level reports: lifecycle, daily loan book, distinct defaults, total
repaid, the monthly protocol summary and APR on a full calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import annualised_rate, fee_buffer, scale_amount
from ledgerlens.functions.time import month_date, utc_date
from ledgerlens.functions.words import call_arg, selector, starts_with_selector, word_value
from ledgerlens.operators.flows import first_by
from ledgerlens.operators.selection import select_calls, select_transfers
from ledgerlens.operators.series import align_series, calendar_spine, moving_averages, running_total, trailing_sum
from ledgerlens.plans import reports as R
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"
def _zero():
    return F.lit(0).cast(DEC)


def loans(ledger: Ledger) -> DataFrame:
    """One row per loan id (both collections merged): first mint time and the
    collateral moved in its mint transactions (0 when none)."""
    return R.mint_collateral(ledger, once_per_transaction=True).select(
        "nft_id", "opened_at", F.coalesce("collateral_units", _zero()).alias("collateral_units")
    )


def closing_call_rows(ledger: Ledger) -> DataFrame:
    """Successful pool calls that repay a loan early or declare its default: hash, loan
    id (the call's first argument), time and ``is_default``."""
    cfg = ledger.cfg
    repay, default = cfg.value("early_repay"), cfg.value("default")
    calls = select_calls(ledger.txs, cfg.pool, succeeded=True).where(starts_with_selector("data", repay) | starts_with_selector("data", default))
    return calls.select(
        "tx_hash", word_value(call_arg("data", 0)).alias("nft_id"), "block_time", (selector("data") == F.lit(default)).alias("is_default")
    ).where(F.col("nft_id").isNotNull())


def closing_calls(ledger: Ledger) -> DataFrame:
    """Per loan id: the earliest closing call of each kind, ``early_repay_at`` and
    ``default_at``, read from the transaction table in one pass."""
    return closing_call_rows(ledger).groupBy("nft_id").agg(
        F.min(F.when(~F.col("is_default"), F.col("block_time"))).alias("early_repay_at"),
        F.min(F.when(F.col("is_default"), F.col("block_time"))).alias("default_at"),
    )


def loan_lifecycle(spark: SparkSession, source) -> DataFrame:
    """Per loan id: opening, collateral, payments, and how it ended."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    pays = R.pool_payments(ledger, whole_history=True).select(word_value("topic1").alias("nft_id"), "amount").where(
        F.col("nft_id").isNotNull()
    )
    paid = pays.groupBy("nft_id").agg(F.sum("amount").cast(DEC).alias("paid_units"), F.count(F.lit(1)).alias("payments"))
    j = (
        loans(ledger)
        .join(paid, "nft_id", "left")
        .join(closing_calls(ledger), "nft_id", "left")
    )
    d, e = F.col("default_at"), F.col("early_repay_at")
    status = (
        F.when(d.isNotNull() & (e.isNull() | (d < e)), "defaulted")
        .when(e.isNotNull(), "repaid")
        .otherwise("open")
    )
    return j.select(
        "nft_id", "opened_at",
        scale_amount("collateral_units", cfg.collateral_decimals).alias("collateral_btc"),
        scale_amount(F.coalesce("paid_units", _zero()), cfg.stable_decimals).alias("paid_usdc"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        e.alias("early_repaid_at"), d.alias("defaulted_at"), status.alias("status"),
    )


def loan_book_daily(spark: SparkSession, source) -> DataFrame:
    """Loans opened, closed and open per day, with the collateral of open loans.

    A loan is open on day d when it opened by d and had not closed by d; the
    counts are prefix sums over days of openings and of the day a loan is
    both opened and closed, so no loan is expanded over the days it is open.
    """
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    close = closing_calls(ledger).select("nft_id", F.least("early_repay_at", "default_at").alias("closed_at"))
    book = loans(ledger).join(close, "nft_id", "left").select(
        "collateral_units",
        utc_date("opened_at").alias("od"),
        utc_date("closed_at").alias("cd"),
    ).withColumn("ed", F.when(F.col("cd").isNotNull(), F.greatest("od", "cd")))
    opened = book.groupBy(F.col("od").alias("day")).agg(
        F.count(F.lit(1)).alias("opened"), F.sum("collateral_units").cast(DEC).alias("oc")
    )
    closed = book.where(F.col("cd").isNotNull()).groupBy(F.col("cd").alias("day")).agg(F.count(F.lit(1)).alias("closed"))
    ended = book.where(F.col("ed").isNotNull()).groupBy(F.col("ed").alias("day")).agg(
        F.count(F.lit(1)).alias("ended"), F.sum("collateral_units").cast(DEC).alias("ec")
    )
    # The calendar runs from the first opening to the last opening or close.
    bounds = book.agg(F.min("od").alias("lo"), F.greatest(F.max("od"), F.max("cd")).alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    j = spine.join(opened, "day", "left").join(closed, "day", "left").join(ended, "day", "left").fillna(
        0, ["opened", "closed", "ended"]
    )
    j = j.withColumn("oc", F.coalesce("oc", _zero())).withColumn("ec", F.coalesce("ec", _zero()))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        "day", F.col("opened").cast("bigint"), F.col("closed").cast("bigint"),
        (F.sum("opened").over(w) - F.sum("ended").over(w)).cast("bigint").alias("open_loans"),
        scale_amount(F.sum("oc").over(w) - F.sum("ec").over(w), cfg.collateral_decimals).alias("open_collateral_btc"),
    ).orderBy(F.col("day").desc())


def distinct_defaults(spark: SparkSession, source) -> DataFrame:
    """One row per loan id with a successful default call: the first such
    call, all calls on the id, and the net collateral its mints put in the pool."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    calls = R.default_calls(ledger).where(F.col("loan_id").isNotNull()).select(
        F.col("loan_id").alias("nft_id"), "block_time", "tx_hash", "success"
    )
    counts = calls.groupBy("nft_id").agg(F.count(F.lit(1)).alias("default_calls"))
    first = first_by(
        calls.where(F.col("success")), ["nft_id"], [F.col("block_time"), F.col("tx_hash")], ["block_time", "tx_hash"]
    ).select("nft_id", F.col("block_time").alias("first_default_at"), F.col("tx_hash").alias("first_default_tx"))
    mints = R.loan_mints(ledger).select("tx_hash", F.col("token_id").alias("nft_id")).distinct()
    pool = F.lit(cfg.pool)
    coll = select_transfers(ledger.tokens, cfg.collateral).join(mints.select("tx_hash").distinct(), "tx_hash", "left_semi")
    per_tx = ledger.distinct(coll).groupBy("tx_hash").agg(
        (
            F.sum(F.when(F.col("to_address") == pool, F.col("value")).otherwise(_zero()))
            - F.sum(F.when(F.col("from_address") == pool, F.col("value")).otherwise(_zero()))
        ).cast(DEC).alias("net")
    )
    net = mints.join(per_tx, "tx_hash", "inner").groupBy("nft_id").agg(F.sum("net").cast(DEC).alias("net"))
    j = first.join(counts, "nft_id", "left").join(net, "nft_id", "left")
    return j.select(
        "nft_id", "first_default_at", "first_default_tx", "default_calls",
        scale_amount(F.coalesce("net", _zero()), cfg.collateral_decimals).alias("net_collateral_btc"),
    )


def early_repay_payments(ledger: Ledger) -> DataFrame:
    """Stable transfers from the caller to the pool inside early-repay calls."""
    cfg = ledger.cfg
    calls = select_calls(ledger.txs, cfg.pool, cfg.value("early_repay")).select(
        "tx_hash", F.col("from_address").alias("from_address")
    )
    t = select_transfers(ledger.tokens, cfg.stable, recipient=cfg.pool)
    return ledger.distinct(t.join(calls, ["tx_hash", "from_address"], "left_semi"))


def total_repaid_daily(spark: SparkSession, source) -> DataFrame:
    """Daily stablecoin repaid: pay-downs plus early full repayments."""
    ledger = as_ledger(spark, source)
    d = ledger.cfg.stable_decimals
    day = F.date_trunc("day", "block_time").alias("day")
    pd = R.stable_inflows(ledger).where("is_paydown").groupBy(day).agg(F.sum("value").cast(DEC).alias("p"))
    er = early_repay_payments(ledger).groupBy(day).agg(F.sum("value").cast(DEC).alias("e"))
    j = align_series(pd, er, "day").withColumn("p", F.coalesce("p", _zero())).withColumn("e", F.coalesce("e", _zero()))
    j = j.withColumn("t", (F.col("p") + F.col("e")).cast(DEC))
    j = running_total(j, "day", "t", "c")
    return j.select(
        "day", scale_amount("p", d).alias("paydown_usdc"), scale_amount("e", d).alias("early_repaid_usdc"),
        scale_amount("t", d).alias("total_repaid_usdc"), scale_amount("c", d).alias("cumulative_repaid_usdc"),
    ).orderBy(F.col("day").desc())


def call_totals_monthly(ledger: Ledger) -> DataFrame:
    """Per month: stablecoin deposited, paid down and repaid early, and successful
    default calls.  Calls and transfers are read once and met by transaction."""
    cfg = ledger.cfg
    to_pool = F.col("to_address") == F.lit(cfg.pool)
    calls_method = lambda name: F.coalesce(starts_with_selector("data", cfg.value(name)), F.lit(False))
    pool_method = lambda name: F.coalesce(to_pool, F.lit(False)) & calls_method(name)
    calls = ledger.txs.where(to_pool | calls_method("paydown")).select(
        "tx_hash", "block_time", F.col("from_address").alias("caller"),
        calls_method("paydown").alias("is_paydown"), pool_method("deposit").alias("is_deposit"),
        pool_method("early_repay").alias("is_early"), (pool_method("default") & F.col("success")).alias("is_default"),
    )
    paid, own = F.col("is_payment"), F.col("party") == F.col("caller")
    kinds = ["is_paydown", "is_deposit", "is_early", "is_default"]
    per_call = calls.join(R.pool_legs(ledger), "tx_hash", "left").groupBy("tx_hash", "block_time", *kinds).agg(
        F.sum(F.when(paid, F.col("value"))).cast(DEC).alias("inflow"),
        F.sum(F.when(paid & own, F.col("value"))).cast(DEC).alias("from_caller"),
        F.count_if(~paid & own).alias("mints"),
    )
    amounts = {
        "deposits": F.when(F.col("is_deposit") & (F.col("mints") > 0), F.col("from_caller")),
        "paydown": F.when(F.col("is_paydown"), F.col("inflow")),
        "early": F.when(F.col("is_early"), F.col("from_caller")),
    }
    counted = per_call.select("block_time", "is_default", *[v.alias(k) for k, v in amounts.items()]).where(
        F.col("is_default") | F.coalesce(*amounts).isNotNull()
    )
    return counted.groupBy(month_date("block_time").alias("month")).agg(
        *[F.sum(c).cast(DEC).alias(c) for c in amounts], F.count_if("is_default").alias("defaults")
    )


def protocol_summary_monthly(spark: SparkSession, source) -> DataFrame:
    """Deposits, pay-downs, early repayments, new loans, defaults and queue
    flows per calendar month, side by side (0 where a part is missing)."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    month = month_date("block_time").alias("month")
    parts = [
        call_totals_monthly(ledger),
        R.loan_mints(ledger).groupBy(month).agg(F.count(F.lit(1)).alias("new_loans")),
        R.redeemer_events(ledger).groupBy(month).agg(
            F.sum(F.when(F.col("event_type") == "inflow", F.col("amount"))).cast(DEC).alias("qin"),
            F.sum(F.when(F.col("event_type") == "withdrawal", F.col("amount"))).cast(DEC).alias("qout"),
        ),
    ]
    j = parts[0]
    for p in parts[1:]:
        j = j.join(p, "month", "full")
    sd, hd = cfg.stable_decimals, cfg.share_decimals
    z = lambda c: F.coalesce(F.col(c), _zero())
    return j.select(
        "month",
        scale_amount(z("deposits"), sd).alias("deposits_usdc"),
        scale_amount(z("paydown"), sd).alias("paydown_usdc"),
        scale_amount(z("early"), sd).alias("early_repaid_usdc"),
        F.coalesce("new_loans", F.lit(0)).cast("bigint").alias("new_loans"),
        F.coalesce("defaults", F.lit(0)).cast("bigint").alias("defaults"),
        scale_amount(z("qin"), hd).alias("queue_in"),
        scale_amount(z("qout"), hd).alias("queue_out"),
    ).orderBy(F.col("month").desc())


def pool_apr_calendar(spark: SparkSession, source) -> DataFrame:
    """Pool APR on every calendar day: supply carried over quiet days, a
    30-calendar-day buffer, and means over calendar days."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    active = R.daily_pool_events(ledger).select("day", "pay_units", "net_units")
    j = calendar_spine(active, "day").join(active, "day", "left")
    j = j.withColumn("pay_units", F.coalesce("pay_units", _zero())).withColumn("net_units", F.coalesce("net_units", _zero()))
    j = running_total(j, "day", "net_units", "supply_units")
    j = trailing_sum(j, "day", "pay_units", "window_units", R.BUFFER_ROWS)
    j = j.withColumn("buffer_units", fee_buffer("window_units", R.BUFFER_SHARE)).withColumn(
        "daily_apr_percent", annualised_rate("buffer_units", "supply_units", R.APR_PERIOD_DAYS)
    )
    j = moving_averages(j, "day", "daily_apr_percent", R.APR_MEAN_ROWS, ["apr_7d_avg", "apr_30d_avg", "apr_60d_avg"])
    pd = cfg.stable_decimals
    return j.select(
        "day",
        scale_amount("pay_units", pd).alias("daily_payments_usdc"),
        scale_amount("supply_units", cfg.share_decimals).alias("total_supply_tokens"),
        (F.col("buffer_units") / F.lit(float(10**pd))).alias("estimated_buffer_usdc"),
        "daily_apr_percent", "apr_7d_avg", "apr_30d_avg", "apr_60d_avg",
    ).orderBy(F.col("day").desc())
