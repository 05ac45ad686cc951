"""First-in first-out matching of outflows to earlier inflows, per account.

With I and W the running inflow and withdrawal totals of an account, an
outflow that cannot be met is ignored rather than carried as debt, so the
amount consumed through event k is

    C_k = W_k + min(0, min_{j <= k} (I_j - W_j)),

a running minimum.  Withdrawal k consumes the cumulative inflow range
[C_{k-1}, C_k) and inflow e covers [I_e - a_e, I_e).  Both families of
ranges tile the line from 0, so merging their start points in one ordered
pass yields the elementary segments, each owned by one inflow and one
withdrawal; no pairs are enumerated.

No window runs over a whole account, so one account holding a large share
of all events still spreads over many tasks.  The prefix sums are two-level:
windows per (account, chunk of the event order) plus a window over the
chunks of an account, which holds one row per chunk.  The merge of the
start points is split the same way, by ranges of position: each account's
line is cut into as many equal ranges as its point count needs, and the
"current inflow / withdrawal" carried into a range comes from a window
over the ranges' last values.

The prefix sums and the start points are used several times each, so both are
written to the shared folder once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import written

DEC = "decimal(38,0)"
# Start points per position range in the merge step.
POINTS_PER_RANGE = 1_000_000


def _prefix_sums(e: DataFrame, account: str, order: Sequence[str]) -> DataFrame:
    """Adds I, W (running inflow and withdrawal totals), C and C_prev.

    Within a chunk ``_c``, local running sums and the local running minimum
    of (inflow - withdrawal); the chunk table carries, per chunk, the totals
    of the earlier chunks and the lowest balance reached before it.
    """
    zero = F.lit(0).cast(DEC)
    wl = Window.partitionBy(account, "_c").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_li", F.sum("_din").over(wl).cast(DEC)).withColumn("_lw", F.sum("_dout").over(wl).cast(DEC))
    e = written(e.withColumn("_lmin", F.min(F.col("_li") - F.col("_lw")).over(wl).cast(DEC)), "fifo")
    blocks = e.groupBy(account, "_c").agg(
        F.sum("_din").cast(DEC).alias("_bi"),
        F.sum("_dout").cast(DEC).alias("_bw"),
        F.min(F.col("_li") - F.col("_lw")).cast(DEC).alias("_bmin"),
    )
    before = Window.partitionBy(account).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        account, "_c", "_bmin",
        F.coalesce(F.sum("_bi").over(before), zero).cast(DEC).alias("_base_i"),
        F.coalesce(F.sum("_bw").over(before), zero).cast(DEC).alias("_base_w"),
    ).withColumn("_low", (F.col("_base_i") - F.col("_base_w") + F.col("_bmin")).cast(DEC))
    blocks = blocks.withColumn("_min_before", F.min("_low").over(before).cast(DEC)).drop("_bmin", "_low")
    e = e.join(blocks, [account, "_c"])
    start_bal = F.col("_base_i") - F.col("_base_w")
    run_min = F.when(F.col("_min_before").isNull(), start_bal + F.col("_lmin")).otherwise(
        F.least(F.col("_min_before"), start_bal + F.col("_lmin"))
    )
    e = e.withColumn("I", (F.col("_base_i") + F.col("_li")).cast(DEC)).withColumn(
        "W", (F.col("_base_w") + F.col("_lw")).cast(DEC)
    )
    e = e.withColumn("C", (F.col("W") + F.least(zero, run_min)).cast(DEC))
    # C where the chunk starts: withdrawals so far plus any unmet shortfall.
    c_start = F.col("_base_w") + F.least(zero, F.coalesce(F.col("_min_before"), zero))
    prev = Window.partitionBy(account, "_c").orderBy(*order)
    return e.withColumn("C_prev", F.coalesce(F.lag("C").over(prev), c_start).cast(DEC))


def _carry_merge(pts: DataFrame, account: str, points_per_range: int) -> DataFrame:
    """For every start point: the inflow and withdrawal current at it and the
    next point's position, with each account cut into position ranges."""
    # Totals of an account reach its points by chunk, so a busy account's points
    # need not meet in one task.
    whole = Window.partitionBy(account)
    acct = pts.groupBy(account, "_c").agg(
        F.max(F.when(F.col("is_end"), F.col("pos"))).alias("_end"), F.count(F.lit(1)).alias("_points")
    ).select(account, "_c", F.max("_end").over(whole).alias("total"), F.sum("_points").over(whole).alias("_n"))
    k = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(points_per_range)))
    # Monotone in pos, which is all the split needs; the exact order inside a
    # range still comes from the decimal positions.
    rng = F.when(F.col("total") > 0, F.least(k - 1, F.floor(F.col("pos").cast("double") / F.col("total").cast("double") * k)))
    pts = pts.join(acct, [account, "_c"]).withColumn("_r", F.coalesce(rng, F.lit(0)).cast("long"))
    order = ["pos", "is_end"]
    wr = Window.partitionBy(account, "_r").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wn = Window.partitionBy(account, "_r").orderBy(*order)
    pts = pts.select(
        account, "pos", "is_end", "total", "_r", "in_id", "out_id",
        F.last("in_id", ignorenulls=True).over(wr).alias("_lin"),
        F.last("out_id", ignorenulls=True).over(wr).alias("_lout"),
        F.lead("pos").over(wn).alias("_lnext"),
    )
    pts = written(pts, "fifo")
    ranges = pts.groupBy(account, "_r").agg(
        # Start positions are distinct within each family, so these are exact.
        F.max_by("in_id", F.when(F.col("in_id").isNotNull(), F.col("pos"))).alias("_rin"),
        F.max_by("out_id", F.when(F.col("out_id").isNotNull(), F.col("pos"))).alias("_rout"),
        F.min("pos").alias("_rfirst"),
    )
    before = Window.partitionBy(account).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    nxt = Window.partitionBy(account).orderBy("_r")
    ranges = ranges.select(
        account, "_r",
        F.last("_rin", ignorenulls=True).over(before).alias("_cin"),
        F.last("_rout", ignorenulls=True).over(before).alias("_cout"),
        F.lead("_rfirst").over(nxt).alias("_rnext"),
    )
    return pts.join(ranges, [account, "_r"]).select(
        account, "pos", "is_end", "total",
        F.coalesce("_lin", "_cin").alias("cur_in"),
        F.coalesce("_lout", "_cout").alias("cur_out"),
        F.coalesce("_lnext", "_rnext").alias("next_pos"),
    )


def fifo_match(
    events: DataFrame,
    account: str,
    order: Sequence[str],
    chunk: str | Column,
    is_inflow: str = "is_inflow",
    amount: str = "amount",
    event_id: str = "event_id",
    points_per_range: int = POINTS_PER_RANGE,
) -> DataFrame:
    """Pairs (inflow event_id, outflow event_id, consumed) per account.

    ``events`` has the account, the order columns, a boolean inflow flag, a
    non-negative amount and a unique ``event_id``.  ``chunk`` is a column
    that never decreases along ``order`` (a day or block range); it bounds
    the rows any one window task sees.
    """
    zero = F.lit(0).cast(DEC)
    a = F.col(amount).cast(DEC)
    id_type = events.schema[event_id].dataType
    e = events.select(
        account, *order, event_id, is_inflow, a.alias("amt"),
        (F.col(chunk) if isinstance(chunk, str) else chunk).alias("_c"),
        F.when(F.col(is_inflow), a).otherwise(zero).alias("_din"),
        F.when(F.col(is_inflow), zero).otherwise(a).alias("_dout"),
    )
    e = written(_prefix_sums(e, account, order), "fifo")
    none = F.lit(None).cast(id_type)
    starts_in = e.where(F.col(is_inflow) & (F.col("amt") > 0)).select(
        account, "_c", (F.col("I") - F.col("amt")).cast(DEC).alias("pos"),
        F.col(event_id).alias("in_id"), none.alias("out_id"), F.lit(False).alias("is_end"),
    )
    starts_out = e.where(~F.col(is_inflow) & (F.col("C") > F.col("C_prev"))).select(
        account, "_c", F.col("C_prev").alias("pos"), none.alias("in_id"), F.col(event_id).alias("out_id"),
        F.lit(False).alias("is_end"),
    )
    ends = e.groupBy(account).agg(F.max("C").cast(DEC).alias("pos"), F.max("_c").alias("_c")).select(
        account, "_c", "pos", none.alias("in_id"), none.alias("out_id"), F.lit(True).alias("is_end"),
    )
    seg = _carry_merge(written(starts_in.unionByName(starts_out).unionByName(ends), "fifo"), account, points_per_range)
    seg = seg.where(
        ~F.col("is_end") & F.col("next_pos").isNotNull() & (F.col("next_pos") > F.col("pos"))
        & (F.col("pos") < F.col("total")) & F.col("cur_in").isNotNull() & F.col("cur_out").isNotNull()
    ).withColumn("len", (F.least("next_pos", "total") - F.col("pos")).cast(DEC))
    return seg.groupBy(account, F.col("cur_in").alias("in_id"), F.col("cur_out").alias("out_id")).agg(
        F.sum("len").cast(DEC).alias("consumed")
    )
