"""Approximate statistics with stated error bounds.

Distinct counts use theta sketches, which merge map-side, so no per-value
shuffle is needed.  A sketch holds up to 2^14 values exactly; beyond, its
relative standard error is below 1%.  Quantiles use ``percentile_approx``, whose
rank error is at most the group size over ``accuracy``.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_LOG_SIZE = 14


def approx_distinct(df: DataFrame, keys: Sequence[str], item: str, out: str = "estimate", extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group of ``keys``, an estimate of the distinct values of ``item``
    (NULL is none).  ``extra`` adds exact aggregates computed in the same pass."""
    extra = dict(extra or {})
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(item, SKETCH_LOG_SIZE)).cast("double")
    return df.groupBy(*keys).agg(F.coalesce(sketch, F.lit(0.0)).alias(out), *[c.alias(n) for n, c in extra.items()])


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count ``n`` and approximate quantiles as array ``q``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(qs), accuracy).alias("q"),
    )
