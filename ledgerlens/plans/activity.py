"""Users over any range of days, and what they do in one sitting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_date
from ledgerlens.operators.carry import so_far
from ledgerlens.operators.series import calendar_spine
from ledgerlens.operators.sketches import SKETCH_LOG_SIZE
from ledgerlens.plans.decoded import protocol_calls
from ledgerlens.plans.holders import user_calls
from ledgerlens.session import run_dir, written
from ledgerlens.sources.ledger import Ledger, as_ledger

RANGES = (7, 30, 90)
SESSION_GAP_MINUTES = 30


def store_daily_users(ledger: Ledger, path: str) -> None:
    """Write one row per day with calls: a summary of its users of at most 128 KB.

    Days can be added later under the same path, as long as each is whole."""
    calls = user_calls(ledger).groupBy(utc_date("block_time").alias("day"))
    calls.agg(F.theta_sketch_agg("from_address", SKETCH_LOG_SIZE).alias("users")).write.mode("append").parquet(path)


def stored_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("day date, users binary").parquet(path)


def active_users_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row, ``est_users``: distinct users from day ``first`` to day ``last``, both
    included, from the stored summaries alone."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_LOG_SIZE)).cast("double"), F.lit(0.0)).alias("est_users"))


def active_users_any_range(spark: SparkSession, source) -> DataFrame:
    """Per calendar day, estimated distinct users of the last 7, 30 and 90 days.

    The calls are read once, for the days' summaries.  Counts up to some ten thousand
    are exact; beyond, the error is about 1%.
    """
    path = run_dir(spark, "daily-users")
    store_daily_users(as_ledger(spark, source), path)
    summaries = stored_users(spark, path)
    # One row a day: a window over all of them is small however many calls there are.
    days = calendar_spine(summaries, "day").join(summaries, "day", "left").withColumn("n", F.unix_date("day"))
    users = lambda d: F.theta_union_agg("users", SKETCH_LOG_SIZE).over(Window.orderBy("n").rangeBetween(1 - d, 0))
    return days.select("day", *[F.coalesce(F.theta_sketch_estimate(users(d)).cast("double"), F.lit(0.0)).alias(f"est_users_{d}d") for d in RANGES])


def protocol_sessions(spark: SparkSession, source, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: a caller's calls with no more than ``gap_minutes`` between
    one and the next, the methods in order, and whether the last call failed.

    The time of the call before, and the start of the session, are carried from day to
    day, so a caller with a large part of all calls is spread over many tasks.
    """
    ledger = as_ledger(spark, source)
    order, day = ["block_time", "tx_hash"], utc_date("block_time")
    calls = written(protocol_calls(ledger).select(F.col("from_address").alias("caller"), *order, "success", "method"), "sessions")
    timed = so_far(calls, order, day, ["caller"], last={"previous": "block_time"}, itself=False)
    apart = F.unix_micros("block_time") - F.unix_micros("previous") > gap_minutes * 60_000_000
    timed = written(timed.withColumn("start", F.when(F.col("previous").isNull() | apart, F.col("block_time"))), "sessions")
    timed = so_far(timed, order, day, ["caller"], last={"started_at": "start"})
    # Per day first, so that a session of months is put together from few parts.
    parts = timed.groupBy("caller", "started_at", day.alias("day")).agg(
        F.max("block_time").alias("ended_at"), F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("success")).alias("failed_calls"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*order, "method"))), lambda c: c["method"]), " > ").alias("methods"),
        F.max_by(~F.col("success"), F.struct(*order)).alias("gave_up"),
    )
    return parts.groupBy("caller", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("calls").alias("calls"), F.sum("failed_calls").alias("failed_calls"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("day", "methods"))), lambda p: p["methods"]), " > ").alias("methods"),
        F.max_by("gave_up", "day").alias("gave_up"),
    )
