"""Exact positions in a global order, over as many tasks as the rows need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import written

_INDEX_BITS = 33  # monotonically_increasing_id: partition above, row in it below


def numbered(df: DataFrame, *order: Column, out: str = "position") -> DataFrame:
    """Adds ``out``, the place 1, 2, 3... of each row in the order.

    Rows are cut into ranges of the order, each range is sorted in its own task,
    and the sizes of the ranges before it are added.  Only one row per range meets
    in a single task.  The sorted rows are written once, since the cuts are drawn
    from a sample and a second run could cut elsewhere.  Rows that tie in the whole
    order are told apart arbitrarily, and all land in one range.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = written(ranged.withColumn("_place", F.monotonically_increasing_id()), "ranks")
    placed = placed.withColumns({
        "_range": F.shiftright("_place", _INDEX_BITS), "_index": F.col("_place").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)),
    })
    sizes = placed.groupBy("_range").agg((F.max("_index") + 1).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_range").withColumn(out, F.col("_start") + F.col("_index") + 1).select(*df.columns, out)
