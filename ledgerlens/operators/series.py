"""Time series: running totals, trailing frames and moving averages.

The daily series hold one row per period, so an unpartitioned window over
them sorts at most a few thousand rows however large the chain is.  Running
totals at event grain (one row per call) use a two-level form instead: a
prefix over days plus a window inside each day over distinct timestamps.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEC = "decimal(38,0)"


def _window(order: str | Column, by: Sequence[str] = ()) -> Window:
    o = F.col(order) if isinstance(order, str) else order
    w = Window.orderBy(o.asc_nulls_last())
    if by:
        w = Window.partitionBy(*by).orderBy(o.asc_nulls_last())
    return w


def running_total(df: DataFrame, order: str, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Prefix sum of a series with one row per ``order`` value (per ``by``)."""
    w = _window(order, by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def running_balance(df: DataFrame, order: str, inflow: str, outflow: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Prefix sum of inflow minus outflow; it can go negative."""
    w = _window(order, by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(F.col(inflow) - F.col(outflow)).over(w))


def running_event_totals(
    df: DataFrame, time: str, values: Sequence[str], count_out: str = "running_count", prefix: str = "running_"
) -> DataFrame:
    """Running count and sums per row, ordered by ``time``; equal times share a total.

    This is ``count(*) / sum(v) OVER (ORDER BY time)`` with the default RANGE
    frame, computed without sending every row to one task: rows are reduced
    to one per distinct timestamp, days get a prefix over days (one row per
    day), and each day runs its own window over its timestamps.  Results are
    joined back to the rows by timestamp.
    """
    t = F.col(time)
    per_time = df.groupBy(time).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).cast(DEC).alias(f"_s_{v}") for v in values]
    ).withColumn("_day", F.date_trunc("day", t))
    per_day = per_time.groupBy("_day").agg(
        F.sum("_n").alias("_dn"), *[F.sum(f"_s_{v}").cast(DEC).alias(f"_ds_{v}") for v in values]
    )
    wd = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    day_prefix = per_day.select(
        "_day",
        F.coalesce(F.sum("_dn").over(wd), F.lit(0)).alias("_pn"),
        *[F.coalesce(F.sum(f"_ds_{v}").over(wd), F.lit(0)).cast(DEC).alias(f"_ps_{v}") for v in values],
    )
    wt = Window.partitionBy("_day").orderBy(t.asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # One row per day: the prefix table stays small whatever the data volume.
    within = per_time.join(F.broadcast(day_prefix), "_day", "left").select(
        t,
        (F.col("_pn") + F.sum("_n").over(wt)).alias(count_out),
        *[(F.col(f"_ps_{v}") + F.sum(f"_s_{v}").over(wt)).cast(DEC).alias(f"{prefix}{v}") for v in values],
    )
    return df.join(within, time, "left")


def trailing_sum(df: DataFrame, order: str, value: str, out: str, rows: int = 30, count_out: str | None = None) -> DataFrame:
    """Sum of this row and the ``rows - 1`` before it."""
    w = _window(order).rowsBetween(-(rows - 1), Window.currentRow)
    df = df.withColumn(out, F.sum(value).over(w))
    if count_out:
        df = df.withColumn(count_out, F.count(F.lit(1)).over(w).cast("int"))
    return df


def moving_averages(df: DataFrame, order: str, value: str, rows: Sequence[int] = (7, 30, 60), names: Sequence[str] | None = None) -> DataFrame:
    """Trailing means over row counts; early rows average what exists."""
    names = names or [f"{value}_{n}_avg" for n in rows]
    for n, name in zip(rows, names):
        w = _window(order).rowsBetween(-(n - 1), Window.currentRow)
        df = df.withColumn(name, F.avg(value).over(w))
    return df


def align_series(a: DataFrame, b: DataFrame, on: str) -> DataFrame:
    """Periods of either series, key merged, NULL keys dropped."""
    return a.join(b, on, "full").where(F.col(on).isNotNull())


def calendar_spine(df: DataFrame, day: str, out: str = "day", unit: str = "day") -> DataFrame:
    """Every day (or month) from the first to the last ``day`` value, gaps included.

    The span is read with one aggregate and expanded with ``sequence`` and
    ``explode``; its length is the calendar span, not the data volume.
    """
    step = F.expr("INTERVAL 1 DAY") if unit == "day" else F.expr("INTERVAL 1 MONTH")
    bounds = df.agg(F.min(day).alias("_lo"), F.max(day).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), step)).alias(out)
    )
