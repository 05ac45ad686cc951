"""Sorting and top-k."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import EVENT_KEY


def newest_first(df: DataFrame, *cols: str) -> DataFrame:
    """Global descending sort, NULLs last."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in cols])


def latest_n(
    df: DataFrame,
    order: Sequence[str],
    n: int,
    by: Sequence[str] = (),
    key: Sequence[str] = tuple(EVENT_KEY),
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` newest distinct rows (per ``by`` group), ranked from 1.

    ``order`` must end with the unique key so that distinct rows never tie;
    redelivered copies tie exactly and share a dense rank.  Spark plans the
    rank filter as a partial group limit before the shuffle, so each task
    forwards at most ``n`` ranks per group and a hot group stays cheap.
    """
    w = Window.orderBy(*[F.col(c).desc_nulls_last() for c in order])
    if by:
        w = Window.partitionBy(*by).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)
    return ranked.dropDuplicates([*by, *key]).withColumn(rank_col, F.col(rank_col).cast("int"))
