"""Approximate reports: cheap over the whole chain history, with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.functions.amounts import scale_amount
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.selection import select_calls, select_transfers
from ledgerlens.operators.sketches import approx_distinct, approx_quantiles
from ledgerlens.plans.holders import user_calls
from ledgerlens.sources.ledger import as_ledger

# Heavy-hitter thresholds as shares of all participations: addresses at or
# above the first are always reported, none below the second.
HEAVY_SHARE = 0.002
LIGHT_SHARE = 0.001


def approx_daily_active_users(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct successful callers of the pool or queue per day."""
    ledger = as_ledger(spark, source)
    calls = user_calls(ledger).withColumn("day", utc_date("block_time"))
    return approx_distinct(
        calls, ["day"], "from_address", "est_active_users", {"calls": F.count(F.lit(1))}
    ).select("day", "est_active_users", "calls")


def approx_distinct_holders_per_token(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct receivers (zero excluded) per fungible token."""
    ledger = as_ledger(spark, source)
    t = ledger.distinct(ledger.tokens.select("tx_hash", "log_index", "contract_address", "to_address"))
    receiver = F.when(F.col("to_address") != F.lit(ZERO_ADDRESS), F.col("to_address"))
    t = t.withColumn("receiver", receiver)
    return approx_distinct(
        t, ["contract_address"], "receiver", "est_receivers", {"transfers": F.count(F.lit(1))}
    ).select("contract_address", "transfers", "est_receivers")


def approx_deposit_size_quantiles(spark: SparkSession, source) -> DataFrame:
    """Weekly median, 90th and 99th percentile of stable paid in by deposit calls."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    calls = select_calls(ledger.txs, cfg.pool, cfg.value("deposit")).select("tx_hash", "from_address")
    t = select_transfers(ledger.tokens, cfg.stable, recipient=cfg.pool)
    t = ledger.distinct(t.join(calls, ["tx_hash", "from_address"], "left_semi"))
    t = t.select(F.date_trunc("week", "block_time").alias("week"), scale_amount("value", cfg.stable_decimals).alias("v"))
    q = approx_quantiles(t, ["week"], "v", [0.5, 0.9, 0.99])
    return q.select(
        "week", F.col("n").alias("payments"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    ).orderBy(F.col("week").desc())


def approx_top_counterparties(spark: SparkSession, source) -> DataFrame:
    """Addresses in the largest share of all token transfers.

    Participations are counted per address with a map-side combine, and
    addresses are kept from midway between the two thresholds; the counts
    are exact, which is within any allowed error.
    """
    ledger = as_ledger(spark, source)
    t = ledger.distinct(ledger.tokens.select("tx_hash", "log_index", "from_address", "to_address"))
    parts = t.select(F.explode(F.array("from_address", "to_address")).alias("address"))
    counts = parts.groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit((HEAVY_SHARE + LIGHT_SHARE) / 2)).select("address", F.col("n").cast("double").alias("est_participations"))
