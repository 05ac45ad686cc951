"""Scaling base units to whole tokens.

Amounts are summed as exact integers and divided once, at the end; dividing a
``decimal(38,0)`` by an integer would keep only six decimal places, so the
division is done in doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_amount(value: "str | Column", decimals: int) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("double") / F.lit(float(10**decimals))


def fee_buffer(payments: "str | Column", share: float = 0.10) -> Column:
    """A fixed share of trailing payments, as the estimated fee buffer."""
    p = F.col(payments) if isinstance(payments, str) else payments
    return p.cast("double") * F.lit(share)


def annualised_rate(buffer: "str | Column", supply: "str | Column", period_days: int = 30) -> Column:
    """Percent APR ``buffer * 10000 * 365 / period / supply / 100`` when both are
    positive, else 0 (also for NULL inputs)."""
    b = (F.col(buffer) if isinstance(buffer, str) else buffer).cast("double")
    s = (F.col(supply) if isinstance(supply, str) else supply).cast("double")
    rate = (b * F.lit(10000.0) * F.lit(365.0) / F.lit(float(period_days))) / s / F.lit(100.0)
    return F.when((s > 0) & (b > 0), rate).otherwise(F.lit(0.0))


def days_to_clear(backlog: "str | Column", outflow: "str | Column") -> Column:
    """Backlog over the period's outflow; NULL unless the outflow is positive."""
    b = F.col(backlog) if isinstance(backlog, str) else backlog
    o = F.col(outflow) if isinstance(outflow, str) else outflow
    return F.when(o > 0, b.cast("double") / o.cast("double"))
