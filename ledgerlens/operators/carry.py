"""Values carried along an order of events, over many tasks.

The order is cut into chunks, such as block ranges or days.  A window runs inside
each chunk, and a second one over one row per chunk brings in what came before it.
No task sees more than one chunk's rows, or one row per chunk, of a key.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEC = "decimal(38,0)"


def so_far(
    df: DataFrame, order: Sequence[str], chunk: Column, by: Sequence[str] = (), *,
    last: Mapping[str, str] | None = None, total: Mapping[str, str] | None = None, itself: bool = True,
) -> DataFrame:
    """Adds, for each row, the last value (``last``, NULLs passed over) or the exact
    integer sum (``total``, 0 before any) of columns from the key's first row up to
    it, as ``{new name: column}``.

    ``chunk`` never falls along ``order``, and the order tells all rows of a key
    apart.  With ``itself`` False the row's own value is left out.  ``df`` is read
    twice: write it first where it is dear.
    """
    last, total = dict(last or {}), dict(total or {})
    rows = df.withColumn("_chunk", chunk)
    place = F.struct(*order)
    ends = rows.groupBy(*by, "_chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_{n}") for n, c in last.items()],
        *[F.sum(c).cast(DEC).alias(f"_{n}") for n, c in total.items()],
    )
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(
        *by, "_chunk", *[F.last(f"_{n}", ignorenulls=True).over(earlier).alias(f"_{n}") for n in last],
        *[F.sum(f"_{n}").over(earlier).alias(f"_{n}") for n in total],
    )
    within = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    zero = F.lit(0).cast(DEC)
    rows = rows.withColumns(
        {n: F.last(c, ignorenulls=True).over(within) for n, c in last.items()} | {n: F.sum(c).over(within) for n, c in total.items()}
    )
    return rows.join(ends, [*by, "_chunk"]).select(
        *df.columns, *[F.coalesce(n, f"_{n}").alias(n) for n in last],
        *[(F.coalesce(n, zero) + F.coalesce(f"_{n}", zero)).cast(DEC).alias(n) for n in total],
    )
