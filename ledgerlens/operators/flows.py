"""Joins of transfers with their transactions, and the aggregations on them.

All joins are equi-joins on the transaction hash.  Fan-out between legs of
the same transaction is never materialised: legs are aggregated per
transaction first and their counts multiplied, which gives the same totals
as the pairwise join without emitting every pair.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


DEC = "decimal(38,0)"


def attach_calls(transfers: DataFrame, txs: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Give each transfer its transaction's columns; unmatched rows drop."""
    tx = txs.select(F.col("tx_hash"), *columns)
    return transfers.join(tx, "tx_hash", "inner")


def match_legs(calls: DataFrame, legs: DataFrame) -> DataFrame:
    """Per call: payment legs from the caller and mint legs to the caller.

    ``calls`` has tx_hash and caller; ``legs`` has tx_hash, party, value and
    ``is_payment`` (else it is a mint).  Adds ``pairs = payments x mints`` and
    ``paired_value = payment value x mints``: what a pairwise join of the two
    kinds would count and sum.
    """
    paid = F.col("is_payment")
    totals = legs.groupBy("tx_hash", F.col("party").alias("caller")).agg(
        F.count_if(paid).alias("payment_legs"), F.count_if(~paid).alias("mint_legs"),
        F.sum(F.when(paid, F.col("value"))).cast(DEC).alias("payment_value"),
        F.sum(F.when(~paid, F.col("value"))).cast(DEC).alias("mint_value"),
    )
    j = calls.join(totals, ["tx_hash", "caller"], "left").withColumns({
        **{c: F.coalesce(c, F.lit(0)) for c in ("payment_legs", "mint_legs")},
        **{c: F.coalesce(c, F.lit(0).cast(DEC)) for c in ("payment_value", "mint_value")},
    })
    return j.withColumn("pairs", F.col("payment_legs") * F.col("mint_legs")).withColumn(
        "paired_value", (F.col("payment_value") * F.col("mint_legs").cast("decimal(20,0)")).cast(DEC)
    )


def tx_leg_totals(df: DataFrame, keys: Sequence[str], legs: Mapping[str, Column], value: str = "value") -> DataFrame:
    """Per transaction, one sum for each leg condition (0 when none matches)."""
    zero = F.lit(0).cast(DEC)
    return df.groupBy(*keys).agg(
        *[F.sum(F.when(cond, F.col(value)).otherwise(zero)).cast(DEC).alias(name) for name, cond in legs.items()]
    )


def conditional_split(df: DataFrame, keys: Sequence[Column | str], value: str, condition: Column, prefix: str = "match") -> DataFrame:
    """Sum and count overall, beside sum and count of rows meeting ``condition``."""
    zero = F.lit(0).cast(DEC)
    cond = F.coalesce(condition, F.lit(False))
    return df.groupBy(*keys).agg(
        F.sum(value).cast(DEC).alias("total_value"),
        F.sum(F.when(cond, F.col(value)).otherwise(zero)).cast(DEC).alias(f"{prefix}_value"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(cond).alias(f"{prefix}_rows"),
    )


def pivot_flows(df: DataFrame, period: Column, tag: str, tags: Sequence[str], value: str, out_names: Mapping[str, str] | None = None) -> DataFrame:
    """One zero-filled sum column per tag (conditional sums, no pivot shuffle)."""
    zero = F.lit(0).cast(DEC)
    names = out_names or {t: t for t in tags}
    return df.groupBy(period).agg(
        *[
            F.coalesce(F.sum(F.when(F.col(tag) == F.lit(t), F.col(value))), zero).cast(DEC).alias(names[t])
            for t in tags
        ]
    )


def tagged_union(frames_by_tag: Mapping[str, DataFrame], tag: str = "event_type") -> DataFrame:
    """Stack tables under a literal tag, keeping duplicates."""
    out = None
    for t, df in frames_by_tag.items():
        tagged = df.withColumn(tag, F.lit(t))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no frames to stack")
    return out


def first_by(df: DataFrame, keys: Iterable[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Per key, the columns of the row that sorts first by ``order``.

    Written as ``min_by`` over a struct of the order columns, an aggregate
    with a map-side partial step, instead of a window sorting whole groups.
    """
    ordering = F.struct(*order)
    payload = F.struct(*[F.col(c) for c in columns])
    agg = df.groupBy(*keys).agg(F.min_by(payload, ordering).alias("_first"))
    return agg.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])
