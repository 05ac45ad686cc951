"""Data-quality audits and chain-wide activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.functions.words import word_fits
from ledgerlens.operators.selection import select_events
from ledgerlens.plans.decoded import protocol_calls
from ledgerlens.sources.ledger import as_ledger
from ledgerlens.sources.schemas import EVENT_KEY

DEC = "decimal(38,0)"

# 10^38 as a 32-byte big-endian word: a 32-byte word is too large for
# decimal(38,0) exactly when it compares >= this (bytes compare unsigned).
OVERFLOW_WORD = (10**38).to_bytes(32, "big")


def word_overflow_audit(spark: SparkSession, source) -> DataFrame:
    """Per emitter and signature: events whose data holds a 32-byte word of
    10^38 or more, all events, and the largest such word.

    Words are compared as bytes, so nothing is decoded; the per-event flags
    are computed before deduplication so only small columns are shuffled.
    """
    ledger = as_ledger(spark, source)
    words = F.expr(
        "CASE WHEN length(data) >= 32 THEN "
        "transform(sequence(0, CAST(floor(length(data) / 32) AS INT) - 1), i -> substring(data, i * 32 + 1, 32)) "
        "ELSE array() END"
    )
    big = F.filter(words, lambda w: w >= F.lit(OVERFLOW_WORD))
    ev = ledger.logs.select(
        *EVENT_KEY, "contract_address", "topic0",
        (F.size(big) > 0).alias("overflow"),
        F.array_max(big).alias("max_word"),
    )
    ev = ledger.distinct(ev)
    agg = ev.groupBy("contract_address", "topic0").agg(
        F.count_if("overflow").alias("overflow_events"),
        F.count(F.lit(1)).alias("total_events"),
        F.max("max_word").alias("max_word"),
    )
    return agg.where(F.col("overflow_events") > 0).select(
        "contract_address", "topic0", "overflow_events", "total_events",
        F.lower(F.hex("max_word")).alias("max_word_hex"),
    )


def undecodable_protocol_events(spark: SparkSession, source) -> DataFrame:
    """Events with a payment, inflow or withdrawal signature, from any
    contract, whose amount cannot be decoded, with the reason."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    names = ["payment", "inflow", "withdrawal"]
    ev = ledger.distinct(select_events(ledger.logs, topic0=[cfg.value(n) for n in names]))
    sig = F.when(F.col("topic0") == F.lit(cfg.value("payment")), "payment").when(
        F.col("topic0") == F.lit(cfg.value("inflow")), "inflow"
    ).otherwise("withdrawal")
    is_payment = F.col("signature") == "payment"
    reason = (
        F.when(is_payment & (F.length("data") != 32), "bad_length")
        .when(is_payment & ~word_fits("data"), "overflow")
        .when(~is_payment & F.col("topic2").isNull(), "missing_amount")
        .when(~is_payment & ((F.length("topic2") > 32) | ~F.coalesce(word_fits("topic2"), F.lit(False))), "overflow")
    )
    out = ev.withColumn("signature", sig).withColumn("reason", reason)
    return out.where(F.col("reason").isNotNull()).select(
        "tx_hash", "log_index", "contract_address", "signature",
        F.length("data").cast("int").alias("data_length"), "reason",
    )


def duplicate_event_audit(spark: SparkSession, source) -> DataFrame:
    """Per event table and day: rows, distinct events, redelivered copies and
    keys whose copies disagree in some other column."""
    ledger = as_ledger(spark, source)
    tables = {"event_logs": ledger.logs, "token_transfers": ledger.tokens, "nft_transfers": ledger.nfts}
    out = None
    for name, df in tables.items():
        others = [c for c in df.columns if c not in EVENT_KEY]
        row = F.struct(*[F.col(c) for c in others])
        per_key = df.groupBy(utc_date("block_time").alias("day"), *EVENT_KEY).agg(
            F.count(F.lit(1)).alias("n"),
            F.min(row).alias("lo"),
            F.max(row).alias("hi"),
        )
        per_day = per_key.groupBy("day").agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting_events"),
        )
        per_day = per_day.select(
            F.lit(name).alias("table_name"), "day", "row_count", "event_count",
            (F.col("row_count") - F.col("event_count")).alias("repeated_rows"), "conflicting_events",
        )
        out = per_day if out is None else out.unionByName(per_day)
    return out


def transfer_orphan_check(spark: SparkSession, source) -> DataFrame:
    """Transfers whose transaction is missing, reverted, or in another block."""
    ledger = as_ledger(spark, source)
    tx = ledger.txs.select(
        "tx_hash", F.col("block_number").alias("tx_block"), F.col("block_time").alias("tx_time"), "success"
    )
    out = None
    for name, df in (("token_transfers", ledger.tokens), ("nft_transfers", ledger.nfts)):
        t = ledger.distinct(df.select(*EVENT_KEY, "block_number", "block_time"))
        j = t.join(tx, "tx_hash", "left")
        problem = (
            F.when(F.col("tx_block").isNull() & F.col("tx_time").isNull() & F.col("success").isNull(), "no_transaction")
            .when(F.col("success") == F.lit(False), "reverted")
            .when(~F.col("block_number").eqNullSafe(F.col("tx_block")) | ~F.col("block_time").eqNullSafe(F.col("tx_time")), "block_mismatch")
        )
        r = j.select(F.lit(name).alias("table_name"), "tx_hash", "log_index", problem.alias("problem")).where(
            F.col("problem").isNotNull()
        )
        out = r if out is None else out.unionByName(r)
    return out


def contract_event_counts_daily(spark: SparkSession, source) -> DataFrame:
    """Events, transactions and payload bytes per emitter, signature and day.

    Counted in two steps (per transaction, then per group) so no distinct
    aggregate is needed and hot contracts are pre-aggregated map-side.
    """
    ledger = as_ledger(spark, source)
    ev = ledger.distinct(
        ledger.logs.select(*EVENT_KEY, "contract_address", "topic0", "block_time", F.length("data").alias("len"))
    )
    per_tx = ev.groupBy("contract_address", "topic0", utc_date("block_time").alias("day"), "tx_hash").agg(
        F.count(F.lit(1)).alias("n"), F.sum("len").alias("bytes")
    )
    return per_tx.groupBy("contract_address", "topic0", "day").agg(
        F.sum("n").alias("event_count"),
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("bytes").cast("bigint").alias("data_bytes"),
    )


def method_calls_daily(spark: SparkSession, source) -> DataFrame:
    """Calls per day, protocol contract and method, with outcomes and callers."""
    ledger = as_ledger(spark, source)
    calls = protocol_calls(ledger)
    per_caller = calls.groupBy(utc_date("block_time").alias("day"), "target", "method", "from_address").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("success")).alias("ok")
    )
    out = per_caller.groupBy("day", "target", "method").agg(
        F.sum("n").alias("calls"), F.sum("ok").alias("succeeded"), F.count(F.lit(1)).alias("callers")
    )
    return out.select(
        "day", "target", "method", "calls", "succeeded",
        (F.col("calls") - F.col("succeeded")).alias("failed"), "callers",
    )

