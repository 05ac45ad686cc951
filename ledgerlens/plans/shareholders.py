"""What pool shares earned their holders, how few hold most of them, and paying
rewards for holding them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.functions.time import utc_date
from ledgerlens.operators.carry import so_far
from ledgerlens.operators.fifo import fifo_match
from ledgerlens.operators.ranks import numbered
from ledgerlens.operators.selection import select_transfers
from ledgerlens.operators.series import calendar_spine
from ledgerlens.plans.fund import pool_flows, price_of
from ledgerlens.plans.holders import share_movements
from ledgerlens.session import written
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"
EVENT = ["block_number", "tx_hash", "log_index"]
BLOCKS_PER_CHUNK = 50_000  # about a day of blocks
REWARD_UNITS = 10**12
HOLDINGS_PER_RANGE = 200_000
TOP_HOLDERS = 10


def _is_user(ledger: Ledger, party: str) -> Column:
    """Neither the zero address nor one of the protocol's own."""
    return ~F.col(party).isin([F.lit(a) for a in [ZERO_ADDRESS, *ledger.cfg.registry_addresses()]])


def valued_share_transfers(ledger: Ledger) -> DataFrame:
    """Every pool-share transfer between two parties with ``price``: stablecoin per
    share in the last transaction that priced one, its own included.  Transfers before
    the first such transaction have its price."""
    priced = pool_flows(ledger).where((F.col("money") > 0) & (F.col("shares") > 0)).select(
        "block_number", "tx_hash", F.lit(-1).alias("log_index"), price_of(ledger.cfg).alias("quote")
    )
    priced = written(priced, "share-prices")
    moves = ledger.distinct(select_transfers(ledger.tokens, ledger.cfg.pool)).where(F.col("from_address") != F.col("to_address"))
    events = moves.select(*EVENT, "block_time", "from_address", "to_address", "value").unionByName(priced, allowMissingColumns=True)
    chunk = F.floor(F.col("block_number") / BLOCKS_PER_CHUNK)
    valued = so_far(events, EVENT, chunk, last={"price": "quote"}).where(F.col("value").isNotNull())
    first = priced.agg(F.min_by("quote", F.struct("block_number", "tx_hash"))).scalar()
    return valued.withColumn("price", F.coalesce("price", first)).drop("quote")


def share_gains_realised(spark: SparkSession, source) -> DataFrame:
    """Per share transfer out of a user's wallet: what the shares had cost, what they
    were worth, and the gain.

    Shares leave a wallet in the order in which they came.  What a wallet sends beyond
    what it had received has no cost and is left out of ``shares``.
    """
    ledger = as_ledger(spark, source)
    unit = float(10**ledger.cfg.share_decimals)
    moves = written(valued_share_transfers(ledger).withColumn("event_id", F.struct(*EVENT)), "share-moves")
    side = lambda party, inflow: moves.where(_is_user(ledger, party)).select(
        F.col(party).alias("holder"), *EVENT, "event_id", F.col("value").alias("amount"), F.lit(inflow).alias("is_inflow")
    )
    used = fifo_match(side("to_address", True).unionByName(side("from_address", False)), "holder", EVENT, F.floor(F.col("block_number") / BLOCKS_PER_CHUNK))
    costs = used.join(moves.select(F.col("event_id").alias("in_id"), F.col("price").alias("paid")), "in_id").groupBy(F.col("out_id").alias("event_id")).agg(
        F.sum("consumed").cast("double").alias("units"), F.sum(F.col("consumed").cast("double") * F.col("paid")).alias("cost")
    )
    sold = moves.where(_is_user(ledger, "from_address")).join(costs, "event_id", "left")
    units, cost = F.coalesce("units", F.lit(0.0)), F.coalesce("cost", F.lit(0.0)) / unit
    proceeds = F.when(units > 0, units * F.col("price") / unit).otherwise(0.0)
    return sold.select(
        "tx_hash", "log_index", F.col("from_address").alias("holder"), F.col("block_time").alias("sent_at"),
        (units / unit).alias("shares"), cost.alias("cost_usdc"), proceeds.alias("proceeds_usdc"), F.round(proceeds - cost, 2).alias("gain_usdc"),
    )


def _holdings(ledger: Ledger) -> tuple[DataFrame, DataFrame]:
    """Balances above zero of users, each with the days at whose end it was held, and
    the calendar from the first to the last day with a transfer."""
    moves = share_movements(ledger).withColumn("day", utc_date("block_time"))
    calendar = calendar_spine(select_transfers(ledger.tokens, ledger.cfg.pool).select(utc_date("block_time").alias("day")), "day")
    daily = moves.where(_is_user(ledger, "holder")).groupBy("holder", "day").agg(F.sum(F.col("received") - F.col("sent")).cast(DEC).alias("change"))
    by_day = Window.partitionBy("holder").orderBy("day")
    held = daily.select(
        "holder", F.col("day").alias("since"), F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(DEC).alias("balance"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), calendar.agg(F.max("day")).scalar()).alias("until"),
    )
    return held.where(F.col("balance") > 0), calendar


def share_concentration_daily(spark: SparkSession, source, per_range: int = HOLDINGS_PER_RANGE) -> DataFrame:
    """Per day: how many hold pool shares, what part the ten largest hold, how few hold
    half, and the Gini coefficient of all holdings.

    Holdings are put in order of size once, however many days they last, and cut into
    ranges of ``per_range``.  Each range is spread over its days and ranked in its own
    task; one row per range and day says how many larger and smaller ones there are.
    """
    ledger = as_ledger(spark, source)
    held, calendar = _holdings(ledger)
    placed = numbered(held, F.col("balance"), F.col("holder"), F.col("since"))
    placed = written(placed.withColumn("range", F.floor((F.col("position") - 1) / per_range)).repartition("range"), "holdings")
    days = placed.withColumn("day", F.explode(F.sequence("since", "until")))
    down = Window.partitionBy("range", "day").orderBy(F.col("position").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = days.select("range", "day", "balance", F.row_number().over(down).alias("place"), F.sum("balance").over(down).cast(DEC).alias("held"))
    parts = written(ranked.groupBy("range", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("balance").cast(DEC).alias("total"), F.sum(F.col("place") * F.col("balance")).cast(DEC).alias("weighted"),
        F.collect_list(F.when(F.col("place") <= TOP_HOLDERS, F.col("balance"))).alias("largest"),
    ), "holdings-by-range")

    larger = Window.partitionBy("day").orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("day")
    zero = F.lit(0).cast(DEC)
    parts = parts.withColumns({
        "n_larger": F.coalesce(F.sum("n").over(larger), F.lit(0)), "held_larger": F.coalesce(F.sum("total").over(larger), zero).cast(DEC), "all": F.sum("total").over(whole).cast(DEC),
    })
    daily = parts.groupBy("day").agg(
        F.sum("n").alias("n"), F.sum("total").cast(DEC).alias("total"),
        # Places count from the largest holding down.
        F.sum(F.col("weighted") + F.col("n_larger") * F.col("total")).cast("double").alias("weighted"),
        F.slice(F.sort_array(F.flatten(F.collect_list("largest")), asc=False), 1, TOP_HOLDERS).alias("largest"),
    )
    # Half is passed in exactly one range a day: only that one is looked at again.
    crossing = parts.where((2 * F.col("held_larger") < F.col("all")) & (2 * (F.col("held_larger") + F.col("total")) >= F.col("all")))
    half = ranked.join(crossing.select("range", "day", "n_larger", "held_larger", "all"), ["range", "day"]).where(2 * (F.col("held") + F.col("held_larger")) >= F.col("all"))
    half = half.groupBy("day").agg(F.min(F.col("place") + F.col("n_larger")).alias("half_holders"))

    n, total = F.col("n").cast("double"), F.col("total").cast("double")
    top = F.aggregate("largest", zero, lambda a, b: (a + b).cast(DEC)).cast("double")
    return calendar.join(daily, "day", "left").join(half, "day", "left").select(
        "day", F.coalesce("n", F.lit(0)).cast("bigint").alias("holders"), (top / total).alias("top10_share"),
        F.col("half_holders").cast("bigint").alias("half_holders"), ((n + 1 - 2 * F.col("weighted") / total) / n).alias("gini"),
    )


def reward_distribution(spark: SparkSession, source, budget: int = REWARD_UNITS) -> DataFrame:
    """Split ``budget`` base units among share holders by balance times seconds held.

    Shares are rounded down; the units left over go to those whose rounding cut off
    most, ties to the smaller address, so that exactly the budget is paid out.
    """
    ledger = as_ledger(spark, source)
    moves = share_movements(ledger).where(_is_user(ledger, "holder")).groupBy("holder", "block_time").agg(F.sum(F.col("received") - F.col("sent")).cast(DEC).alias("change"))
    end = ledger.tokens.agg(F.unix_seconds(F.max("block_time"))).scalar()
    held = so_far(moves, ["block_time"], utc_date("block_time"), ["holder"], total={"balance": "change"})
    # A holding counts from each change to the end; the next change takes the rest back.
    zero = F.lit(0).cast(DEC)
    gained = F.greatest(F.col("balance"), zero) - F.greatest(F.col("balance") - F.col("change"), zero)
    points = held.groupBy("holder").agg(F.sum(gained.cast(DEC) * (end - F.unix_seconds("block_time"))).cast(DEC).alias("points"))
    points = written(points.where(F.col("points") > 0), "reward-points")
    # Long division in two steps keeps every number within 38 digits.
    step = 10**6
    high, low = divmod(budget, step)
    split = points.withColumn("all", points.agg(F.sum("points").cast(DEC)).scalar())
    split = split.withColumn("x", (F.col("points") * F.lit(high)).cast(DEC)).withColumn("q", F.expr("x div all"))
    split = split.withColumn("y", ((F.col("x") - F.col("q") * F.col("all")) * F.lit(step) + F.col("points") * F.lit(low)).cast(DEC)).withColumn("r", F.expr("y div all"))
    split = split.select("holder", "points", (F.col("q") * step + F.col("r")).cast(DEC).alias("units"), (F.col("y") - F.col("r") * F.col("all")).cast(DEC).alias("cut_off"))
    order = numbered(split, F.col("cut_off").desc(), F.col("holder"))
    left = F.lit(budget) - order.agg(F.sum("units")).scalar()
    return order.select("holder", "points", (F.col("units") + F.when(F.col("position") <= left, 1).otherwise(0)).cast(DEC).alias("reward_units"))
