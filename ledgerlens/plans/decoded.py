"""Typed tables decoded from raw logs and calls, and transfer tables rebuilt
from raw ``Transfer`` events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ProtocolConfig
from ledgerlens.functions.time import utc_date
from ledgerlens.functions.words import call_arg, decode_uint, topic_address, word_fits, word_value
from ledgerlens.operators.selection import select_calls, select_events
from ledgerlens.plans import reports as R
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"


def decode_payment_events(spark: SparkSession, source, lenient: bool = False) -> DataFrame:
    """The pool's payment events with loan id (topic1) and amount (data).

    Values of 10^38 or more, or data longer than 32 bytes, fail the job unless
    ``lenient``; then the value is NULL and ``decode_error`` is true.
    """
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    ev = ledger.distinct(select_events(ledger.logs, cfg.pool, cfg.value("payment"), cfg.pool_start))
    guard = (F.col("contract_address") == F.lit(cfg.pool)) & (F.col("topic0") == F.lit(cfg.value("payment")))
    loan = decode_uint("topic1", guard=guard, lenient=lenient, what="payment loan id")
    amount = decode_uint("data", guard=guard, lenient=lenient, what="payment amount")
    bad_data = (F.length("data") > 32) | ~F.coalesce(word_fits("data"), F.lit(True))
    bad_topic = F.coalesce(~word_fits("topic1") | (F.length("topic1") > 32), F.lit(False))
    return ev.select(
        "tx_hash", "log_index", "block_number", "block_time",
        loan.alias("loan_id"), amount.alias("amount"),
        (bad_data | bad_topic).alias("decode_error"),
    )


def decode_redeemer_events(spark: SparkSession, source) -> DataFrame:
    """Redemption-queue inflows and withdrawals with holder and share amount."""
    ev = R.redeemer_events(as_ledger(spark, source))
    return ev.select("tx_hash", "log_index", "block_number", "block_time", "event_type", "holder", "amount")


def decode_share_supply_changes(spark: SparkSession, source) -> DataFrame:
    """Pool share transfers with parties, amount and signed supply change."""
    ev = R.share_transfer_events(as_ledger(spark, source))
    return ev.select(
        "tx_hash", "log_index", "block_time",
        topic_address("topic1").alias("from_address"),
        topic_address("topic2").alias("to_address"),
        "amount", "supply_change",
    )


def decode_default_calls(spark: SparkSession, source) -> DataFrame:
    """Default calls on the pool, failed ones included, with the loan id."""
    calls = R.default_calls(as_ledger(spark, source))
    return calls.select("tx_hash", "block_time", F.col("from_address").alias("caller"), "success", "loan_id")


def method_name(cfg: ProtocolConfig, data: str = "data") -> Column:
    """Registry name of the call's selector; 'none' for empty data, else 'unknown'."""
    d = F.col(data)
    expr = F.when(F.length(d) == 0, F.lit("none"))
    for name, sel in cfg.by_kind("selector").items():
        expr = expr.when(F.substring(d, 1, len(sel)) == F.lit(sel), F.lit(name))
    return expr.otherwise(F.lit("unknown"))


def target_name(cfg: ProtocolConfig, names: list[str], col: str = "to_address") -> Column:
    expr = None
    for n in names:
        cond = F.col(col) == F.lit(cfg.value(n))
        expr = F.when(cond, F.lit(n)) if expr is None else expr.when(cond, F.lit(n))
    return expr


PROTOCOL_TARGETS = ["pool", "redeemer", "router"]


def protocol_calls(ledger: Ledger) -> DataFrame:
    cfg = ledger.cfg
    calls = select_calls(ledger.txs, [cfg.value(n) for n in PROTOCOL_TARGETS])
    return calls.withColumn("target", target_name(cfg, PROTOCOL_TARGETS)).withColumn("method", method_name(cfg))


def decode_protocol_calls(spark: SparkSession, source) -> DataFrame:
    """Every call to the pool, redeemer or router with its method and first
    argument (NULL when absent or too large to represent)."""
    ledger = as_ledger(spark, source)
    calls = protocol_calls(ledger)
    return calls.select(
        "tx_hash", "block_time", F.col("from_address").alias("caller"), "target", "method",
        word_value(call_arg("data", 0)).alias("first_arg"), "success",
    )


# ------------------------------------------------- transfers from raw logs
def token_transfer_logs(ledger: Ledger) -> DataFrame:
    """Raw ``Transfer`` events shaped as fungible transfers: two indexed
    parties, no fourth topic, a 32-byte amount below 10^38."""
    cfg = ledger.cfg
    ev = select_events(ledger.logs, topic0=cfg.value("transfer")).where(
        F.col("topic1").isNotNull() & F.col("topic2").isNotNull() & F.col("topic3").isNull()
        & (F.length("data") == 32)
    )
    ev = ev.where(word_fits("data"))
    return ledger.distinct(ev).select(
        "tx_hash", "log_index", "block_number", "block_time", "contract_address",
        topic_address("topic1").alias("from_address"),
        topic_address("topic2").alias("to_address"),
        word_value("data").alias("value"),
    )


def token_transfers_from_logs(spark: SparkSession, source) -> DataFrame:
    """The fungible-token transfer table rebuilt from raw transfer events."""
    return token_transfer_logs(as_ledger(spark, source))


def nft_transfers_from_logs(spark: SparkSession, source) -> DataFrame:
    """The NFT transfer table rebuilt from transfer events with the id in topic3."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    ev = select_events(ledger.logs, topic0=cfg.value("transfer")).where(
        F.col("topic1").isNotNull() & F.col("topic2").isNotNull() & F.col("topic3").isNotNull()
        & (F.length("data") == 0)
    )
    ev = ev.where(F.coalesce(word_fits("topic3"), F.lit(False)))
    return ledger.distinct(ev).select(
        "tx_hash", "log_index", "block_number", "block_time", "contract_address",
        topic_address("topic1").alias("from_address"),
        topic_address("topic2").alias("to_address"),
        word_value("topic3").alias("token_id"),
    )


def transfer_log_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Decoded transfer table against transfers rebuilt from events, per token,
    day and status (matched, differs, only_table, only_logs)."""
    ledger = as_ledger(spark, source)
    cols = ["contract_address", "from_address", "to_address", "value", "block_time"]
    a = ledger.distinct(ledger.tokens).select("tx_hash", "log_index", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = token_transfer_logs(ledger).select("tx_hash", "log_index", *[F.col(c).alias(f"b_{c}") for c in cols])
    j = a.join(b, ["tx_hash", "log_index"], "full")
    has_a, has_b = F.col("a_contract_address").isNotNull(), F.col("b_contract_address").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    status = (
        F.when(has_a & has_b & same, "matched")
        .when(has_a & has_b, "differs")
        .when(has_a, "only_table")
        .otherwise("only_logs")
    )
    pick = lambda c: F.when(has_a, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}"))
    j = j.select(
        pick("contract_address").alias("contract_address"),
        utc_date(pick("block_time")).alias("day"),
        status.alias("status"),
        pick("value").alias("value"),
    )
    return j.groupBy("contract_address", "day", "status").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("value").cast(DEC).alias("value_sum")
    )
