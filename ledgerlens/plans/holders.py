"""Balances, counterparties and user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.functions.amounts import scale_amount
from ledgerlens.functions.time import month_date, utc_date
from ledgerlens.operators.selection import select_calls, select_touching, select_transfers
from ledgerlens.operators.series import running_total
from ledgerlens.plans import reports as R
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"
def _zero():
    return F.lit(0).cast(DEC)


def share_movements(ledger: Ledger) -> DataFrame:
    """Each pool-share transfer as two rows: received by ``to``, sent by ``from``.

    Zero (mint source, burn target) is not a holder.
    """
    t = ledger.distinct(select_transfers(ledger.tokens, ledger.cfg.pool))
    sides = F.array(
        F.struct(F.col("to_address").alias("holder"), F.col("value").alias("received"), _zero().alias("sent")),
        F.struct(F.col("from_address").alias("holder"), _zero().alias("received"), F.col("value").alias("sent")),
    )
    m = t.select("block_time", F.explode(sides).alias("m")).select("block_time", "m.*")
    return m.where(F.col("holder") != F.lit(ZERO_ADDRESS))


def share_balances(spark: SparkSession, source) -> DataFrame:
    """Current share balance of every holder from all share transfers."""
    ledger = as_ledger(spark, source)
    m = share_movements(ledger)
    agg = m.groupBy("holder").agg(
        F.sum("received").cast(DEC).alias("received_units"),
        F.sum("sent").cast(DEC).alias("sent_units"),
        F.min("block_time").alias("first_seen"),
        F.max("block_time").alias("last_seen"),
    )
    return agg.select(
        "holder", "received_units", "sent_units",
        (F.col("received_units") - F.col("sent_units")).cast(DEC).alias("balance_units"),
        "first_seen", "last_seen",
    )


def share_balances_daily(spark: SparkSession, source) -> DataFrame:
    """End-of-day share balance of each holder on days its balance moved.

    The window is per holder over its active days, so its size is bounded by
    the calendar span, not by the holder's number of transfers.
    """
    ledger = as_ledger(spark, source)
    m = share_movements(ledger)
    daily = m.groupBy("holder", utc_date("block_time").alias("day")).agg(
        (F.sum("received") - F.sum("sent")).cast(DEC).alias("net_change_units")
    )
    w = Window.partitionBy("holder").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("balance_units", F.sum("net_change_units").over(w).cast(DEC))


def _pool_token_balance_daily(ledger: Ledger, token: bytes, decimals: int, unit: str) -> DataFrame:
    pool = F.lit(ledger.cfg.pool)
    t = ledger.distinct(select_touching(ledger.tokens, token, ledger.cfg.pool))
    daily = t.groupBy(utc_date("block_time").alias("day")).agg(
        F.sum(F.when(F.col("to_address") == pool, F.col("value")).otherwise(_zero())).cast(DEC).alias("i"),
        F.sum(F.when(F.col("from_address") == pool, F.col("value")).otherwise(_zero())).cast(DEC).alias("o"),
        F.count(F.lit(1)).alias("transfers"),
    ).withColumn("n", (F.col("i") - F.col("o")).cast(DEC))
    daily = running_total(daily, "day", "n", "b")
    return daily.select(
        "day",
        scale_amount("i", decimals).alias(f"inflow_{unit}"),
        scale_amount("o", decimals).alias(f"outflow_{unit}"),
        scale_amount("n", decimals).alias(f"net_{unit}"),
        scale_amount("b", decimals).alias(f"balance_{unit}"),
        "transfers",
    ).orderBy(F.col("day").desc())


def pool_stable_balance_daily(spark: SparkSession, source) -> DataFrame:
    """Daily stablecoin into and out of the pool, and its running balance."""
    ledger = as_ledger(spark, source)
    return _pool_token_balance_daily(ledger, ledger.cfg.stable, ledger.cfg.stable_decimals, "usdc")


def pool_collateral_balance_daily(spark: SparkSession, source) -> DataFrame:
    """Daily collateral into and out of the pool, and what the pool holds."""
    ledger = as_ledger(spark, source)
    return _pool_token_balance_daily(ledger, ledger.cfg.collateral, ledger.cfg.collateral_decimals, "btc")


def pool_counterparties(spark: SparkSession, source) -> DataFrame:
    """Every address that exchanged stablecoin with the pool."""
    ledger = as_ledger(spark, source)
    pool = F.lit(ledger.cfg.pool)
    t = ledger.distinct(select_touching(ledger.tokens, ledger.cfg.stable, ledger.cfg.pool)).where(
        ~((F.col("from_address") == pool) & (F.col("to_address") == pool))
    )
    to_pool = F.col("to_address") == pool
    cp = t.select(
        F.when(to_pool, F.col("from_address")).otherwise(F.col("to_address")).alias("counterparty"),
        F.when(to_pool, F.col("value")).otherwise(_zero()).alias("to_pool"),
        F.when(to_pool, _zero()).otherwise(F.col("value")).alias("from_pool"),
        "block_time",
    )
    d = ledger.cfg.stable_decimals
    agg = cp.groupBy("counterparty").agg(
        F.sum("to_pool").cast(DEC).alias("tp"), F.sum("from_pool").cast(DEC).alias("fp"),
        F.count(F.lit(1)).alias("transfers"), F.min("block_time").alias("first_seen"),
        F.max("block_time").alias("last_seen"),
    )
    return agg.select(
        "counterparty", scale_amount("tp", d).alias("to_pool_usdc"), scale_amount("fp", d).alias("from_pool_usdc"),
        "transfers", "first_seen", "last_seen",
    )


def redemption_backlog_by_account(spark: SparkSession, source) -> DataFrame:
    """Per holder: shares queued, withdrawn and still waiting."""
    ledger = as_ledger(spark, source)
    ev = R.redeemer_events(ledger).where(F.col("topic1").isNotNull() & F.col("topic2").isNotNull())
    is_in = F.col("event_type") == "inflow"
    agg = ev.groupBy("holder").agg(
        F.sum(F.when(is_in, F.col("amount")).otherwise(_zero())).cast(DEC).alias("q"),
        F.sum(F.when(is_in, _zero()).otherwise(F.col("amount"))).cast(DEC).alias("w"),
        F.count_if(is_in).alias("requests"),
        F.count_if(~is_in).alias("withdrawals"),
        F.max("block_time").alias("last_event_at"),
    )
    d = ledger.cfg.share_decimals
    return agg.select(
        "holder", scale_amount("q", d).alias("queued"), scale_amount("w", d).alias("withdrawn"),
        scale_amount(F.col("q") - F.col("w"), d).alias("backlog"),
        "requests", "withdrawals", "last_event_at",
    )


# --------------------------------------------------------------- depositors
def qualifying_deposits(ledger: Ledger) -> DataFrame:
    """Deposit calls with a payment leg and a mint leg; amount = payments once."""
    return R.deposit_calls(ledger).where((F.col("payment_legs") > 0) & (F.col("mint_legs") > 0))


def deposits_daily_distinct(spark: SparkSession, source) -> DataFrame:
    """Daily deposits counted once per call, without the pairing fan-out."""
    ledger = as_ledger(spark, source)
    d = ledger.cfg.stable_decimals
    q = qualifying_deposits(ledger)
    daily = q.groupBy(F.date_trunc("day", "block_time").alias("time_period")).agg(
        F.sum("payment_value").cast(DEC).alias("v"), F.count(F.lit(1)).alias("deposit_count")
    )
    daily = running_total(daily, "time_period", "v", "cv")
    return daily.select(
        "time_period", scale_amount("v", d).alias("total_usdc_deposited"),
        scale_amount("cv", d).alias("cumulative_usdc_deposited"), "deposit_count",
    ).orderBy(F.col("time_period").desc())


def top_depositors(spark: SparkSession, source, n: int = 100) -> DataFrame:
    """The ``n`` callers who deposited the most stablecoin, ranked."""
    ledger = as_ledger(spark, source)
    q = qualifying_deposits(ledger)
    per = q.groupBy(F.col("caller").alias("depositor")).agg(
        F.sum("payment_value").cast(DEC).alias("v"), F.count(F.lit(1)).alias("deposits")
    )
    top = per.orderBy(F.col("v").desc(), F.col("depositor").asc()).limit(n)
    w = Window.orderBy(F.col("v").desc(), F.col("depositor").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "depositor", "deposits",
        scale_amount("v", ledger.cfg.stable_decimals).alias("deposited_usdc"),
    )


def depositor_cohorts_monthly(spark: SparkSession, source) -> DataFrame:
    """Depositor retention by month of first deposit."""
    ledger = as_ledger(spark, source)
    q = qualifying_deposits(ledger)
    active = q.select("caller", month_date("block_time").alias("active_month")).distinct()
    first = F.min("active_month").over(Window.partitionBy("caller"))
    j = active.withColumn("cohort_month", first).groupBy("cohort_month", "active_month").agg(
        F.count(F.lit(1)).alias("active_depositors")
    )
    # Everyone in a cohort deposits in its first month.
    founders = F.when(F.col("active_month") == F.col("cohort_month"), F.col("active_depositors"))
    j = j.withColumn("cohort_size", F.max(founders).over(Window.partitionBy("cohort_month")))
    return j.select(
        "cohort_month", "active_month",
        F.months_between("active_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_depositors",
        (F.col("active_depositors") / F.col("cohort_size")).alias("retention"),
    )


# ---------------------------------------------------------------- users
def user_calls(ledger: Ledger) -> DataFrame:
    cfg = ledger.cfg
    return select_calls(ledger.txs, [cfg.pool, cfg.redeemer], succeeded=True)


def daily_active_users(spark: SparkSession, source) -> DataFrame:
    """Distinct successful callers of the pool or queue per day, and new ones."""
    ledger = as_ledger(spark, source)
    per = user_calls(ledger).groupBy(utc_date("block_time").alias("day"), "from_address").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = per.groupBy("from_address").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_users")
    )
    daily = per.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"), F.sum("n").alias("calls"))
    return daily.join(first, "day", "left").select(
        "day", "active_users", F.coalesce("new_users", F.lit(0)).alias("new_users"), "calls"
    )


ROUTED_METHODS = ["deposit", "paydown", "early_repay", "open_loan"]


def router_share_daily(spark: SparkSession, source) -> DataFrame:
    """Per day and method, calls straight to the pool versus through the router."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    calls = select_calls(ledger.txs, [cfg.pool, cfg.router])
    method = None
    for m in ROUTED_METHODS:
        cond = F.substring("data", 1, 4) == F.lit(cfg.value(m))
        method = F.when(cond, F.lit(m)) if method is None else method.when(cond, F.lit(m))
    calls = calls.withColumn("method", method).where(F.col("method").isNotNull())
    direct = F.col("to_address") == F.lit(cfg.pool)
    agg = calls.groupBy(utc_date("block_time").alias("day"), "method").agg(
        F.count_if(direct).alias("direct_calls"), F.count_if(~direct).alias("routed_calls")
    )
    return agg.withColumn(
        "routed_share", F.col("routed_calls") / (F.col("direct_calls") + F.col("routed_calls"))
    )
