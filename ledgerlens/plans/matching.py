"""Reports built on graph search and first-in first-out matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.functions.amounts import scale_amount
from ledgerlens.operators.carry import so_far
from ledgerlens.operators.fifo import fifo_match
from ledgerlens.operators.graph import connected_components, shortest_hops
from ledgerlens.operators.selection import select_calls, select_transfers
from ledgerlens.plans import reports as R
from ledgerlens.session import written
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"
# Block-number span of one chunk of a holder's events in the FIFO matching
# (about a day of blocks at two-second block times).
BLOCKS_PER_CHUNK = 50_000
QUEUE_ORDER = ["block_number", "tx_hash", "log_index"]
#: Days whose payouts say how fast the queue moves.
RATE_DAYS = 30


def wallet_link_components(spark: SparkSession, source) -> DataFrame:
    """Wallets linked by direct pool-share transfers, grouped into components
    of two or more addresses named by their smallest address."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    excluded = [F.lit(a) for a in [ZERO_ADDRESS, *cfg.registry_addresses()]]
    t = ledger.distinct(select_transfers(ledger.tokens, cfg.pool))
    edges = t.where(
        ~F.col("from_address").isin(excluded) & ~F.col("to_address").isin(excluded)
        & (F.col("from_address") != F.col("to_address"))
    ).select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").where(F.col("component_size") >= 2).select(
        F.col("vertex").alias("address"), F.col("component").alias("component_id"), "component_size"
    )


def collateral_hop_paths(spark: SparkSession, source) -> DataFrame:
    """Per successful loan-opening call: the fewest collateral transfers
    leading from the borrower to the pool inside the transaction."""
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    calls = select_calls(ledger.txs, [cfg.pool, cfg.router], cfg.value("open_loan"), succeeded=True).select(
        "tx_hash", "block_time", F.col("from_address").alias("borrower")
    )
    t = select_transfers(ledger.tokens, cfg.collateral).join(calls.select("tx_hash"), "tx_hash", "left_semi")
    t = ledger.distinct(t)
    pool = F.lit(cfg.pool)
    per_tx = t.groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("collateral_transfers"),
        F.sum(F.when(F.col("to_address") == pool, F.col("value"))).cast(DEC).alias("delivered"),
    )
    edges = t.select(F.col("tx_hash").alias("group"), F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    starts = calls.select(F.col("tx_hash").alias("group"), F.col("borrower").alias("start"))
    hops = shortest_hops(edges, starts, cfg.pool).withColumnRenamed("group", "tx_hash")
    j = calls.join(hops, "tx_hash", "left").join(per_tx, "tx_hash", "left")
    return j.select(
        "tx_hash", "block_time", "borrower", "hops",
        scale_amount(F.coalesce("delivered", F.lit(0).cast(DEC)), cfg.collateral_decimals).alias("delivered_btc"),
        F.coalesce("collateral_transfers", F.lit(0)).cast("bigint").alias("collateral_transfers"),
    )


def queue_events(ledger: Ledger) -> tuple[DataFrame, DataFrame]:
    """Requests and payouts of the redemption queue that name a holder and an amount,
    and what each payout took from which request: a holder's oldest come first."""
    ev = R.redeemer_events(ledger).where(F.col("holder").isNotNull() & F.col("amount").isNotNull()).select(
        "holder", "block_number", "tx_hash", "log_index", "block_time", "amount",
        F.struct("block_number", "tx_hash", "log_index").alias("event_id"), (F.col("event_type") == "inflow").alias("is_inflow"),
    )
    ev = written(ev, "redemption-queue")
    return ev, fifo_match(ev, "holder", QUEUE_ORDER, F.floor(F.col("block_number") / F.lit(BLOCKS_PER_CHUNK)))


def redemption_wait_measured(spark: SparkSession, source) -> DataFrame:
    """Measured wait of each redemption request: each holder's withdrawals
    consume that holder's oldest unconsumed inflows first."""
    ledger = as_ledger(spark, source)
    d = ledger.cfg.share_decimals
    ev, pairs = queue_events(ledger)
    outs = ev.where(~F.col("is_inflow")).select(F.col("event_id").alias("out_id"), F.col("block_time").alias("out_time"))
    pairs = pairs.join(outs, "out_id")
    wait_days = (F.unix_micros("out_time") - F.unix_micros("in_time")) / F.lit(86400e6)
    ins = ev.where(F.col("is_inflow")).select(
        F.col("event_id").alias("in_id"), "tx_hash", "log_index", "holder",
        F.col("block_time").alias("in_time"), "amount",
    )
    m = pairs.drop("holder").join(ins.select("in_id", "in_time"), "in_id")
    per_in = m.groupBy("in_id").agg(
        F.sum("consumed").cast(DEC).alias("redeemed_units"),
        F.sum(F.col("consumed").cast("double") * wait_days).alias("wsum"),
        F.max_by("out_time", "out_id").alias("last_out"),
    )
    j = ins.join(per_in, "in_id", "left")
    red = F.coalesce("redeemed_units", F.lit(0).cast(DEC))
    return j.select(
        "tx_hash", "log_index", "holder", F.col("in_time").alias("requested_at"),
        scale_amount("amount", d).alias("amount"),
        scale_amount(red, d).alias("redeemed"),
        F.when(red > 0, F.col("wsum") / red.cast("double")).alias("mean_wait_days"),
        F.when((red > 0) & (red >= F.col("amount")), F.col("last_out")).alias("fully_redeemed_at"),
    )


def redemption_wait_daily(spark: SparkSession, source) -> DataFrame:
    """Per UTC day of request: how many redemption requests were made, how
    many have been redeemed in part or in full, the share-weighted mean of
    their measured waits and an approximate 90th percentile of the per-request
    mean wait.  The percentile uses a bounded-memory sketch per day, so a day
    holding a large share of all requests still fits one task's memory."""
    w = redemption_wait_measured(spark, source)
    red = F.col("redeemed").cast("double")
    waited = F.col("mean_wait_days").isNotNull()
    daily = w.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(waited, F.lit(1))).alias("redeemed_requests"),
        F.sum("amount").alias("requested_shares"),
        F.sum("redeemed").alias("redeemed_shares"),
        (F.sum(F.when(waited, red * F.col("mean_wait_days"))) / F.sum(F.when(waited, red))).alias("mean_wait_days"),
        F.percentile_approx("mean_wait_days", 0.9, 10000).alias("p90_wait_days"),
    )
    return daily.orderBy("day")


def redemption_payout_forecast(spark: SparkSession, source) -> DataFrame:
    """Per redemption request not yet paid out in full: what is still waiting, how many
    shares are ahead of it in the whole queue, and the days until its payout at the
    pace of the last 30 days (NULL if nothing was paid out then)."""
    ledger = as_ledger(spark, source)
    unit = ledger.cfg.share_decimals
    ev, pairs = queue_events(ledger)
    taken = pairs.groupBy(F.col("in_id").alias("event_id")).agg(F.sum("consumed").cast(DEC).alias("taken"))
    left = (F.col("amount") - F.coalesce("taken", F.lit(0).cast(DEC))).cast(DEC)
    waiting = written(ev.where("is_inflow").join(taken, "event_id", "left").withColumn("left", left).where(F.col("left") > 0), "redemption-queue")
    queue = so_far(waiting, QUEUE_ORDER, F.floor(F.col("block_number") / F.lit(BLOCKS_PER_CHUNK)), total={"ahead": "left"}, itself=False)
    now = ledger.logs.agg(F.max("block_time")).scalar()
    recent = ev.where(~F.col("is_inflow") & (F.col("block_time") > now - F.expr(f"INTERVAL {RATE_DAYS * 24} HOURS")))
    pace = recent.agg((F.sum("amount").cast("double") / RATE_DAYS)).scalar()
    return queue.select(
        "tx_hash", "log_index", "holder", F.col("block_time").alias("requested_at"), scale_amount("left", unit).alias("waiting_shares"),
        scale_amount("ahead", unit).alias("ahead_shares"), F.try_divide((F.col("ahead") + F.col("left")).cast("double"), pace).alias("est_wait_days"),
    )
