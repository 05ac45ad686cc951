"""The protocol's core reports.

Each report is a function ``(spark, source)``: ``source`` is a folder holding
the ledger tables or a :class:`~ledgerlens.sources.ledger.Ledger`.  Contract
addresses, selectors, signatures, decimals and block floors come from the
protocol registry, so one job serves any deployment.  Every report returns a
DataFrame sorted newest period first; callers ``write`` it where they want.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.functions.amounts import annualised_rate, days_to_clear, fee_buffer, scale_amount
from ledgerlens.functions.time import bucket_time
from ledgerlens.functions.words import starts_with_selector
from ledgerlens.operators.decode import decode_call_args, decode_event_data, decode_event_topics
from ledgerlens.operators.flows import (
    attach_calls,
    conditional_split,
    match_legs,
    pivot_flows,
    tagged_union,
    tx_leg_totals,
)
from ledgerlens.operators.selection import (
    label_columns,
    select_calls,
    select_events,
    select_mints,
    select_transfers,
    sign_supply_changes,
)
from ledgerlens.operators.series import (
    moving_averages,
    running_balance,
    running_event_totals,
    running_total,
    trailing_sum,
)
from ledgerlens.operators.topk import latest_n, newest_first
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"

# Share of trailing payments taken as the pool's fee buffer, the frame of
# payment days it spans, and the APR period in the pool's formula.
BUFFER_SHARE = 0.10
BUFFER_ROWS = 30
APR_PERIOD_DAYS = 30
# Row counts of the APR moving averages.
APR_MEAN_ROWS = (7, 30, 60)
# Newest logs shown for inspection.
LATEST_LOGS = 50


# ---------------------------------------------------------------- inflows
def stable_inflows(ledger: Ledger) -> DataFrame:
    """Stable transfers into the pool, each with its transaction's target,
    selector and pay-down flag; transfers without a transaction drop."""
    cfg = ledger.cfg
    t = ledger.distinct(select_transfers(ledger.tokens, cfg.stable, recipient=cfg.pool))
    paydown = cfg.value("paydown")
    return attach_calls(
        t,
        ledger.txs,
        [
            F.col("to_address").alias("tx_target"),
            F.when(F.length("data") >= 4, F.substring("data", 1, 4)).alias("selector"),
            F.coalesce(starts_with_selector("data", paydown), F.lit(False)).alias("is_paydown"),
        ],
    )


def inflow_split(spark: SparkSession, source, grain: str = "day") -> DataFrame:
    """Stable volume and transfer count into the pool per period, with the
    part whose transaction calls ``paydown`` split out.

    The pay-down test is on the top-level selector only, whatever the call's
    target or success; deposits and router hops count in the total.
    """
    ledger = as_ledger(spark, source)
    dec = ledger.cfg.stable_decimals
    j = stable_inflows(ledger)
    agg = conditional_split(j, [bucket_time("block_time", grain).alias("time_period")], "value", F.col("is_paydown"), "paydown")
    out = agg.select(
        "time_period",
        scale_amount("total_value", dec).alias("total_usdc_volume"),
        scale_amount("paydown_value", dec).alias("paydown_usdc_volume"),
        F.col("total_rows").alias("total_transfers"),
        F.col("paydown_rows").alias("paydown_transfers"),
    )
    return newest_first(out, "time_period")


def inflow_split_daily(spark: SparkSession, source) -> DataFrame:
    return inflow_split(spark, source, "day")


def inflow_split_weekly(spark: SparkSession, source) -> DataFrame:
    """The inflow split per calendar week starting Monday 00:00 UTC."""
    return inflow_split(spark, source, "week")


# --------------------------------------------------------------- deposits
def pool_legs(ledger: Ledger) -> DataFrame:
    """Stable transfers to the pool (``is_payment``) and mints of pool shares, read
    in one pass, each with the ``party`` that paid or received."""
    cfg = ledger.cfg
    token, giver, taker = F.col("contract_address"), F.col("from_address"), F.col("to_address")
    paid = (token == F.lit(cfg.stable)) & (taker == F.lit(cfg.pool))
    minted = (token == F.lit(cfg.pool)) & (giver == F.lit(ZERO_ADDRESS))
    is_payment = token == F.lit(cfg.stable)
    return ledger.distinct(ledger.tokens.where(paid | minted)).select(
        "tx_hash", F.when(is_payment, giver).otherwise(taker).alias("party"), is_payment.alias("is_payment"), "value"
    )


def deposit_calls(ledger: Ledger) -> DataFrame:
    """Deposit calls to the pool with their payment and share-mint legs.

    Payment legs: stable transfers from the caller to the pool.  Mint legs:
    pool-token transfers from zero to the caller.  Legs are counted per call,
    never paired row by row.
    """
    cfg = ledger.cfg
    calls = select_calls(ledger.txs, cfg.pool, cfg.value("deposit")).select(
        "tx_hash", "block_time", F.col("from_address").alias("caller")
    )
    return match_legs(calls, pool_legs(ledger))


def deposits_daily(spark: SparkSession, source) -> DataFrame:
    """Daily and cumulative deposits, counting every (payment, mint) pair.

    A call with m payments and n mints adds m x n to the count and each
    payment n times; calls lacking either leg add nothing.
    """
    ledger = as_ledger(spark, source)
    return finish_deposits(deposit_days(ledger), ledger.cfg)


def deposit_days(ledger: Ledger) -> DataFrame:
    """Per day with pairs: paired deposit value ``v`` and pair count."""
    legs = deposit_calls(ledger).where(F.col("pairs") > 0)
    return legs.groupBy(bucket_time("block_time", "day").alias("time_period")).agg(
        F.sum("paired_value").cast(DEC).alias("v"), F.sum("pairs").alias("deposit_count")
    )


def finish_deposits(days: DataFrame, cfg) -> DataFrame:
    """Scaled daily and cumulative deposits, newest day first."""
    dec = cfg.stable_decimals
    daily = running_total(days, "time_period", "v", "cv")
    out = daily.select(
        "time_period",
        scale_amount("v", dec).alias("total_usdc_deposited"),
        scale_amount("cv", dec).alias("cumulative_usdc_deposited"),
        F.col("deposit_count").cast("bigint"),
    )
    return newest_first(out, "time_period")


# ------------------------------------------------------- early repayments
def early_repay_legs(ledger: Ledger) -> DataFrame:
    """Per early-repay call that has any token transfer: stable paid in by the
    caller and collateral returned to the caller (0 when absent)."""
    cfg = ledger.cfg
    calls = select_calls(ledger.txs, cfg.pool, cfg.value("early_repay")).select(
        "tx_hash", "block_time", F.col("from_address").alias("caller")
    )
    t = ledger.distinct(ledger.tokens.join(calls.select("tx_hash"), "tx_hash", "left_semi"))
    j = t.select("tx_hash", "contract_address", "from_address", "to_address", "value").join(calls, "tx_hash")
    c, fr, to = F.col("contract_address"), F.col("from_address"), F.col("to_address")
    legs = {
        "usdc_units": (c == F.lit(cfg.stable)) & (fr == F.col("caller")) & (to == F.lit(cfg.pool)),
        "cbbtc_units": (c == F.lit(cfg.collateral)) & (fr == F.lit(cfg.pool)) & (to == F.col("caller")),
    }
    return tx_leg_totals(j, ["tx_hash", "block_time", "caller"], legs)


def early_repayments_daily(spark: SparkSession, source) -> DataFrame:
    """Daily and cumulative stable repaid and collateral returned by early
    full repayments; a call with only unrelated transfers adds zeros."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    per_tx = early_repay_legs(ledger)
    daily = per_tx.groupBy(bucket_time("block_time", "day").alias("time_period")).agg(
        F.sum("usdc_units").cast(DEC).alias("u"), F.sum("cbbtc_units").cast(DEC).alias("c")
    )
    daily = running_total(running_total(daily, "time_period", "u", "cu"), "time_period", "c", "cc")
    out = daily.select(
        "time_period",
        scale_amount("u", cfg.stable_decimals).alias("daily_usdc_repaid"),
        scale_amount("c", cfg.collateral_decimals).alias("daily_cbbtc_redeemed"),
        scale_amount("cu", cfg.stable_decimals).alias("cumulative_usdc_repaid"),
        scale_amount("cc", cfg.collateral_decimals).alias("cumulative_cbbtc_redeemed"),
    )
    return newest_first(out, "time_period")


# --------------------------------------------------------------- defaults
def default_calls(ledger: Ledger, *, lenient: bool = False) -> DataFrame:
    """Every default call to the pool (failed and repeated ones too) with the
    loan id from its first argument; NULL when the data is too short."""
    cfg = ledger.cfg
    return decode_call_args(ledger.txs, cfg.pool, cfg.value("default"), out="loan_id", lenient=lenient)


def loan_mints(ledger: Ledger) -> DataFrame:
    """Distinct mints of loan NFTs in either collection."""
    cfg = ledger.cfg
    return ledger.distinct(select_mints(ledger.nfts, cfg.loan_nfts))


def mint_collateral(ledger: Ledger, *, once_per_transaction: bool = False) -> DataFrame:
    """Per loan id: first mint time, mints, and the collateral moved in its
    mint transactions.

    Every collateral transfer in a mint transaction counts (router hops
    included), and ids minted together each get the whole sum.  Collateral
    is summed per transaction before meeting the mints.  An id minted in both
    collections by one transaction counts its collateral per mint, or once.
    """
    cfg = ledger.cfg
    mints = loan_mints(ledger).select("tx_hash", F.col("token_id").alias("nft_id"), "block_time")
    if once_per_transaction:
        mints = mints.distinct()
    coll = select_transfers(ledger.tokens, cfg.collateral).join(mints.select("tx_hash").distinct(), "tx_hash", "left_semi")
    per_tx = ledger.distinct(coll).groupBy("tx_hash").agg(F.sum("value").cast(DEC).alias("tx_units"))
    return mints.join(per_tx, "tx_hash", "left").groupBy("nft_id").agg(
        F.min("block_time").alias("opened_at"),
        F.count(F.lit(1)).alias("mints"),
        F.count("tx_units").alias("mints_with_collateral"),
        F.sum("tx_units").cast(DEC).alias("collateral_units"),
    )


def defaulted_loans(spark: SparkSession, source) -> DataFrame:
    """One row per default call: loan id, collateral of its mint, running
    count and volume (calls at the same instant share a running total)."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    calls = default_calls(ledger).select("tx_hash", "block_time", "loan_id")
    sizes = mint_collateral(ledger).select(F.col("nft_id").alias("loan_id"), "collateral_units")
    j = calls.join(sizes, "loan_id", "left").withColumn(
        "units", F.coalesce("collateral_units", F.lit(0).cast(DEC))
    )
    r = running_event_totals(j, "block_time", ["units"], count_out="total_defaulted_nfts")
    d = cfg.collateral_decimals
    out = r.select(
        F.col("block_time").alias("date"),
        F.col("loan_id").alias("nft_id"),
        scale_amount("units", d).alias("cbbtc_size"),
        F.col("tx_hash").alias("default_tx_hash"),
        F.col("total_defaulted_nfts").cast("bigint"),
        scale_amount("running_units", d).alias("total_defaulted_cbbtc_volume"),
    )
    return newest_first(out, "date")


# ------------------------------------------------------- redemption queue
def redeemer_events(ledger: Ledger, *, lenient: bool = False) -> DataFrame:
    """Distinct inflow and withdrawal events of the redemption queue at or
    after its start block, tagged, with holder and share amount."""
    cfg = ledger.cfg
    sigs = {"inflow": cfg.value("inflow"), "withdrawal": cfg.value("withdrawal")}
    ev = decode_event_topics(ledger.logs, cfg.redeemer, list(sigs.values()), cfg.redeemer_start, lenient=lenient)
    ev = ledger.distinct(ev)
    tag = F.when(F.col("topic0") == F.lit(sigs["inflow"]), F.lit("inflow")).otherwise(F.lit("withdrawal"))
    return ev.withColumn("event_type", tag)


def redemption_flows(ledger: Ledger) -> DataFrame:
    """Daily inflow and withdrawal share units (0 when none)."""
    ev = redeemer_events(ledger)
    stacked = tagged_union(
        {
            "inflow": ev.where(F.col("event_type") == "inflow").select("block_time", "amount"),
            "withdrawal": ev.where(F.col("event_type") == "withdrawal").select("block_time", "amount"),
        }
    )
    return pivot_flows(
        stacked,
        bucket_time("block_time", "day").alias("day"),
        "event_type",
        ["inflow", "withdrawal"],
        "amount",
        {"inflow": "in_units", "withdrawal": "out_units"},
    )


def redemption_queue_daily(spark: SparkSession, source) -> DataFrame:
    """Daily shares entering and leaving the queue, the running backlog from
    the start block, and backlog over the day's withdrawals as days-to-clear."""
    ledger = as_ledger(spark, source)
    return finish_redemption_queue(redemption_flows(ledger), ledger.cfg)


def finish_redemption_queue(flows: DataFrame, cfg) -> DataFrame:
    """Running backlog and days-to-clear over daily flows (one row per day)."""
    d = cfg.share_decimals
    daily = running_balance(flows, "day", "in_units", "out_units", "backlog_units")
    out = daily.select(
        "day",
        scale_amount("in_units", d).alias("volume_deposited"),
        scale_amount("out_units", d).alias("volume_redeemed"),
        scale_amount("backlog_units", d).alias("amount_waiting_for_redemption"),
        days_to_clear("backlog_units", "out_units").alias("est_wait_days"),
    )
    return newest_first(out, "day")


REDEMPTION_LABELS = {
    "day": "day",
    "volume_deposited": "Volume Deposited (Inflow)",
    "volume_redeemed": "Volume Redeemed (Withdrawals)",
    "amount_waiting_for_redemption": "Amounts Waiting for Redemptions",
    "est_wait_days": "Est. Avg Waiting Time (Days)",
}


def redemption_queue_labelled(spark: SparkSession, source) -> DataFrame:
    """The redemption queue per day under the column titles of its chart."""
    return label_columns(redemption_queue_daily(spark, source), REDEMPTION_LABELS)


# ---------------------------------------------------------------- pool APR
def pool_payments(ledger: Ledger, *, lenient: bool = False, whole_history: bool = False) -> DataFrame:
    """Distinct payment events of the pool, at or after its start block unless
    the whole history is asked for."""
    cfg = ledger.cfg
    ev = decode_event_data(ledger.logs, cfg.pool, cfg.value("payment"), None if whole_history else cfg.pool_start, lenient=lenient, what="payment amount")
    return ledger.distinct(ev)


def share_transfer_events(ledger: Ledger, *, lenient: bool = False) -> DataFrame:
    """Distinct share-token transfer events of the pool with signed supply change."""
    cfg = ledger.cfg
    ev = decode_event_data(ledger.logs, cfg.pool, cfg.value("transfer"), cfg.pool_start, lenient=lenient, what="share transfer amount")
    return sign_supply_changes(ledger.distinct(ev))


def daily_payments(ledger: Ledger) -> DataFrame:
    return pool_payments(ledger).groupBy(bucket_time("block_time", "day").alias("day")).agg(
        F.sum("amount").cast(DEC).alias("pay_units"),
        F.count(F.lit(1)).alias("num_payments"),
        F.countDistinct("topic1").alias("paying_loans"),
    )


def daily_supply_changes(ledger: Ledger) -> DataFrame:
    """Net supply change and share-transfer count per day."""
    return share_transfer_events(ledger).groupBy(bucket_time("block_time", "day").alias("day")).agg(
        F.sum("supply_change").cast(DEC).alias("net_units"),
        F.count(F.lit(1)).alias("transfer_events"),
    )


def rolling_buffer(ledger: Ledger) -> DataFrame:
    """Payment days with the fee buffer over the 30-row frame of payment days."""
    p = trailing_sum(daily_payments(ledger), "day", "pay_units", "window_units", BUFFER_ROWS, count_out="window_days")
    return p.withColumn("buffer_units", fee_buffer("window_units", BUFFER_SHARE))


def daily_pool_events(ledger: Ledger) -> DataFrame:
    """Per day with loan payments or share transfers: units paid, payments, and the
    change of share supply (each NULL on a day without such events).

    Both kinds carry their amount in the same place, so one scan reads both.
    """
    cfg = ledger.cfg
    payment = F.col("topic0") == F.lit(cfg.value("payment"))
    ev = decode_event_data(
        ledger.logs, cfg.pool, [cfg.value("payment"), cfg.value("transfer")], cfg.pool_start, what="pool event amount"
    )
    ev = sign_supply_changes(ledger.distinct(ev))
    return ev.groupBy(bucket_time("block_time", "day").alias("day")).agg(
        F.sum(F.when(payment, F.col("amount"))).cast(DEC).alias("pay_units"),
        F.nullif(F.count_if(payment), F.lit(0)).alias("num_payments"),
        F.sum(F.when(~payment, F.col("supply_change"))).cast(DEC).alias("net_units"),
    )


def pool_apr_daily(spark: SparkSession, source) -> DataFrame:
    """Daily payments, share supply, fee buffer, APR and its row-based means.

    Days are the union of payment days and share-transfer days.  APR is 0
    unless the day has both a positive buffer and positive supply, and those
    zeros enter the 7/30/60-row means.
    """
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    j = daily_pool_events(ledger)
    # The buffer's rows are payment days: other days get a frame of their own.
    paid = F.col("num_payments").isNotNull()
    frame = Window.partitionBy(paid).orderBy("day").rowsBetween(1 - BUFFER_ROWS, Window.currentRow)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumns({
        "buffer_units": F.when(paid, fee_buffer(F.sum("pay_units").over(frame), BUFFER_SHARE)),
        "supply_units": F.when(F.col("net_units").isNotNull(), F.sum("net_units").over(so_far)),
    })
    j = j.withColumn("daily_apr_percent", annualised_rate("buffer_units", "supply_units", APR_PERIOD_DAYS))
    j = moving_averages(j, "day", "daily_apr_percent", APR_MEAN_ROWS, ["apr_7d_avg", "apr_30d_avg", "apr_60d_avg"])
    sd, pd = cfg.share_decimals, cfg.stable_decimals
    out = j.select(
        "day",
        scale_amount(F.coalesce("pay_units", F.lit(0)), pd).alias("daily_payments_usdc"),
        F.col("num_payments").cast("bigint"),
        scale_amount("supply_units", sd).alias("total_supply_tokens"),
        (F.col("buffer_units") / F.lit(float(10**pd))).alias("estimated_buffer_usdc"),
        "daily_apr_percent",
        "apr_7d_avg",
        "apr_30d_avg",
        "apr_60d_avg",
    )
    return newest_first(out, "day")


# ------------------------------------------------------------ latest logs
LOG_ORDER = ["block_time", "block_number", "tx_hash", "topic0", "data", "log_index"]


def latest_logs(ledger: Ledger, contract: bytes, n: int = LATEST_LOGS) -> DataFrame:
    """The ``n`` newest distinct events of a contract, any signature, no floor."""
    ev = select_events(ledger.logs, contract)
    return latest_n(ev, LOG_ORDER, n)


def latest_contract_logs(spark: SparkSession, source) -> DataFrame:
    """The pool's 50 newest raw events, for inspection by eye."""
    ledger = as_ledger(spark, source)
    top = latest_logs(ledger, ledger.cfg.pool, LATEST_LOGS)
    return top.orderBy("rank").select("block_time", "block_number", "tx_hash", "topic0", "data")
