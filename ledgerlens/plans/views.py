"""Intermediate tables of the core reports, exposed as queries of their own:
one row per transfer, call, mint, event or day that feeds a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import scale_amount
from ledgerlens.operators.series import running_total
from ledgerlens.operators.topk import latest_n
from ledgerlens.plans import reports as R
from ledgerlens.sources.ledger import as_ledger


def stable_inflows_to_pool(spark: SparkSession, source) -> DataFrame:
    """Each stable transfer into the pool with its transaction's target,
    selector and pay-down flag."""
    ledger = as_ledger(spark, source)
    j = R.stable_inflows(ledger)
    return j.select(
        "tx_hash", "log_index", "block_time", F.col("from_address").alias("sender"),
        scale_amount("value", ledger.cfg.stable_decimals).alias("amount_usdc"),
        "tx_target", "selector", "is_paydown",
    )


def deposit_leg_matches(spark: SparkSession, source) -> DataFrame:
    """Per deposit call: matched payment and mint legs and what their pairing
    adds to the deposit report."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    legs = R.deposit_calls(ledger)
    return legs.select(
        "tx_hash", "block_time", "caller",
        F.col("payment_legs").cast("bigint").alias("payments"),
        F.col("mint_legs").cast("bigint").alias("mints"),
        F.col("pairs").cast("bigint").alias("pairs"),
        scale_amount("payment_value", cfg.stable_decimals).alias("paid_usdc"),
        scale_amount("paired_value", cfg.stable_decimals).alias("paired_usdc"),
        scale_amount("mint_value", cfg.share_decimals).alias("minted_shares"),
    )


def early_repay_tx_legs(spark: SparkSession, source) -> DataFrame:
    """Per early full repayment call with any transfer: stable paid in by the
    caller and collateral returned to the caller."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    return R.early_repay_legs(ledger).select(
        "tx_hash", "block_time", "caller",
        scale_amount("usdc_units", cfg.stable_decimals).alias("usdc_amount"),
        scale_amount("cbbtc_units", cfg.collateral_decimals).alias("cbbtc_amount"),
    )


def loan_nft_mints(spark: SparkSession, source) -> DataFrame:
    """Every mint of a loan NFT in either collection, with its first holder."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    coll = F.when(F.col("contract_address") == F.lit(cfg.value("loan_nft_a")), "loan_nft_a").otherwise("loan_nft_b")
    return R.loan_mints(ledger).select(
        "tx_hash", "log_index", "block_time", coll.alias("collection"),
        F.col("token_id").alias("nft_id"), F.col("to_address").alias("holder"),
    )


def loan_collateral_size(spark: SparkSession, source) -> DataFrame:
    """Collateral moved in the mint transactions of each loan id."""
    ledger = as_ledger(spark, source)
    m = R.mint_collateral(ledger).where(F.col("mints_with_collateral") > 0)
    return m.select(
        "nft_id", F.col("mints").cast("bigint"),
        scale_amount("collateral_units", ledger.cfg.collateral_decimals).alias("collateral_btc"),
    )


def share_supply_daily(spark: SparkSession, source) -> DataFrame:
    """Daily net share supply change and supply after the day."""
    ledger = as_ledger(spark, source)
    return finish_share_supply(R.daily_supply_changes(ledger), ledger.cfg)


def finish_share_supply(changes: DataFrame, cfg) -> DataFrame:
    """Scaled net change and running supply over daily changes."""
    d = cfg.share_decimals
    s = running_total(changes, "day", "net_units", "supply_units")
    return s.select(
        "day", scale_amount("net_units", d).alias("net_change_tokens"),
        scale_amount("supply_units", d).alias("total_supply_tokens"),
        F.col("transfer_events").cast("bigint"),
    ).orderBy(F.col("day").desc())


def payment_totals_daily(spark: SparkSession, source) -> DataFrame:
    """Daily sum and count of loan payments and the loans paying."""
    ledger = as_ledger(spark, source)
    p = R.daily_payments(ledger)
    return p.select(
        "day", scale_amount("pay_units", ledger.cfg.stable_decimals).alias("payments_usdc"),
        F.col("num_payments").cast("bigint"), F.col("paying_loans").cast("bigint"),
    ).orderBy(F.col("day").desc())


def rolling_fee_buffer(spark: SparkSession, source) -> DataFrame:
    """Per payment day, the fee buffer over it and the 29 payment days before."""
    ledger = as_ledger(spark, source)
    d = ledger.cfg.stable_decimals
    b = R.rolling_buffer(ledger)
    return b.select(
        "day", scale_amount("pay_units", d).alias("payments_usdc"), "window_days",
        (F.col("buffer_units") / F.lit(float(10**d))).alias("estimated_buffer_usdc"),
    ).orderBy(F.col("day").desc())


def redeemer_events_tagged(spark: SparkSession, source) -> DataFrame:
    """Queue inflows and withdrawals in one table, tagged by type."""
    ledger = as_ledger(spark, source)
    ev = R.redeemer_events(ledger)
    return ev.select(
        "tx_hash", "log_index", "block_time", "event_type",
        scale_amount("amount", ledger.cfg.share_decimals).alias("amount"),
    )


def latest_logs_per_contract(spark: SparkSession, source, n: int = R.LATEST_LOGS) -> DataFrame:
    """Every emitter's ``n`` newest distinct events, ranked from 1."""
    ledger = as_ledger(spark, source)
    top = latest_n(ledger.logs, R.LOG_ORDER, n, by=["contract_address"])
    return top.select(
        "contract_address", "rank", "block_time", "block_number", "tx_hash", "log_index", "topic0", "data"
    )
