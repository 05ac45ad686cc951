"""The pool as a fund: what a share is worth, what holders earned, and whether
cash and loans cover their claims.

A share's price is measured where money and shares change hands together: in
transactions that both move stablecoin to or from the pool and mint or burn
shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import ZERO_ADDRESS
from ledgerlens.functions.amounts import scale_amount
from ledgerlens.functions.time import month_date, utc_date
from ledgerlens.operators.selection import select_transfers
from ledgerlens.operators.series import calendar_spine
from ledgerlens.plans.holders import share_movements
from ledgerlens.plans.loans import closing_calls
from ledgerlens.plans.servicing import agreed_terms, loan_openings, payments_by_loan
from ledgerlens.sources.ledger import Ledger, as_ledger

DEC = "decimal(38,0)"
YIELD_DAYS = 30


def _total(value: Column, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast(DEC)


def pool_flows(ledger: Ledger) -> DataFrame:
    """Per transaction: stablecoin into (``cash_in``) and out of the pool, shares
    minted and burnt, and ``money`` and ``shares``, the amounts that price a share
    (NULL unless the transaction has both)."""
    cfg = ledger.cfg
    pool, zero = F.lit(cfg.pool), F.lit(ZERO_ADDRESS)
    came, went, v = F.col("to_address"), F.col("from_address"), F.col("value")
    cash = (F.col("contract_address") == F.lit(cfg.stable)) & ((came == pool) | (went == pool))
    supply = (F.col("contract_address") == pool) & ((came == zero) | (went == zero))
    per_tx = ledger.distinct(ledger.tokens.where(cash | supply)).groupBy("tx_hash").agg(
        F.min("block_time").alias("block_time"), F.min("block_number").alias("block_number"),
        _total(v, cash & (came == pool)).alias("cash_in"), _total(v, cash & (went == pool)).alias("cash_out"),
        _total(v, supply & (went == zero)).alias("minted"), _total(v, supply & (came == zero)).alias("burnt"),
        F.count_if(supply & (went == zero)).alias("mints"),
        F.sum(F.when(cash, v)).cast(DEC).alias("money"), F.sum(F.when(supply, v)).cast(DEC).alias("shares"),
    )
    both = F.col("money").isNotNull() & F.col("shares").isNotNull()
    return per_tx.withColumns({"money": F.when(both, F.col("money")), "shares": F.when(F.col("money").isNotNull(), F.col("shares"))})


def price_of(cfg, money: str = "money", shares: str = "shares") -> Column:
    """Stablecoin per share, NULL where no share was priced."""
    return F.try_divide(scale_amount(money, cfg.stable_decimals), scale_amount(shares, cfg.share_decimals))


def priced_days(ledger: Ledger, flows: DataFrame) -> DataFrame:
    """The measured ``share_price`` of each day that has one."""
    priced = flows.where(F.col("money").isNotNull()).groupBy(utc_date("block_time").alias("day"))
    return priced.agg(F.sum("money").alias("money"), F.sum("shares").alias("shares")).select(
        "day", price_of(ledger.cfg).alias("share_price")
    )


def _carried(value: str, order: str) -> Column:
    """The value, or the last one before it; over a calendar, one row a period."""
    return F.last(value, ignorenulls=True).over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def pool_yield_measured(spark: SparkSession, source) -> DataFrame:
    """Share price on every calendar day, and its change over 30 days as a yearly
    rate.  A day without a priced transaction keeps the price before it."""
    ledger = as_ledger(spark, source)
    days = priced_days(ledger, pool_flows(ledger))
    daily = calendar_spine(days, "day").join(days, "day", "left").select("day", _carried("share_price", "day").alias("share_price"))
    before = F.lag("share_price", YIELD_DAYS).over(Window.orderBy("day"))
    growth = F.try_divide(F.col("share_price"), before) - F.lit(1.0)
    return daily.withColumn("yield_30d_percent", growth * F.lit(365.0 / YIELD_DAYS * 100))


def holder_statements_monthly(spark: SparkSession, source) -> DataFrame:
    """Account statement of each share holder, from the first transfer on, quiet
    months included: shares in and out, value, and what the shares earned.

    Days before the first price use that one.  Earnings are what the value changed
    by beyond shares that came and went at their days' prices.
    """
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    moves = share_movements(ledger).withColumn("day", utc_date("block_time"))
    moved = select_transfers(ledger.tokens, cfg.pool).select(utc_date("block_time").alias("day"))
    last = moved.agg(F.trunc(F.max("day"), "month")).scalar()

    measured = priced_days(ledger, pool_flows(ledger))
    span = calendar_spine(
        moved.agg(F.trunc(F.min("day"), "month").alias("lo"), F.last_day(F.max("day")).alias("hi"))
        .select(F.explode(F.array("lo", "hi")).alias("day")),
        "day",
    )
    whole = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prices = span.join(measured, "day", "left").select(
        "day", F.coalesce(_carried("share_price", "day"), F.first("share_price", ignorenulls=True).over(whole)).alias("price")
    )
    month_ends = prices.where(F.col("day") == F.last_day("day")).select(
        F.trunc("day", "month").alias("month"), F.col("price").alias("end_price"),
        F.lag("price").over(Window.orderBy("day")).alias("start_price"),
    )

    # One row per calendar day and month: small however many transfers there are.
    active = moves.join(F.broadcast(prices), "day").groupBy("holder", F.trunc("day", "month").alias("month")).agg(
        F.sum("received").cast(DEC).alias("shares_in"), F.sum("sent").cast(DEC).alias("shares_out"),
        F.sum((F.col("received") - F.col("sent")).cast("double") * F.col("price")).alias("moved_value"),
    )
    by_month = Window.partitionBy("holder").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = active.withColumns({
        "closing": F.sum(F.col("shares_in") - F.col("shares_out")).over(so_far).cast(DEC),
        "until": F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last),
    })
    months = active.withColumn("active_month", F.col("month")).withColumn(
        "month", F.explode(F.sequence("active_month", "until", F.expr("INTERVAL 1 MONTH")))
    )
    moving = F.col("month") == F.col("active_month")
    months = months.withColumns({
        c: F.when(moving, F.col(c)).otherwise(F.lit(0).cast(t)) for c, t in [("shares_in", DEC), ("shares_out", DEC), ("moved_value", "double")]
    }).withColumn("opening", (F.col("closing") - F.col("shares_in") + F.col("shares_out")).cast(DEC))
    unit = F.lit(float(10**cfg.share_decimals))
    value = F.col("closing").cast("double") * F.col("end_price")
    opened = F.when(F.col("opening") == 0, F.lit(0.0)).otherwise(F.col("opening").cast("double") * F.col("start_price"))
    return months.join(F.broadcast(month_ends), "month").select(
        "holder", "month", F.col("opening").alias("opening_shares"), "shares_in", "shares_out",
        F.col("closing").alias("closing_shares"), (value / unit).alias("closing_value_usdc"),
        F.round((value - opened - F.col("moved_value")) / unit, 2).alias("earned_usdc"),
    )


def loan_value_changes(ledger: Ledger) -> DataFrame:
    """By month, how much the principal still out on loans changed.

    A loan is worth the unpaid share of its principal from the month it opens to
    the one before it closes.  Only months in which a loan opens, pays or closes
    make a row, so no loan is repeated over the months it is merely open.
    """
    closed = closing_calls(ledger).select("nft_id", month_date(F.least("early_repay_at", "default_at")).alias("closed"))
    paid = payments_by_loan(ledger, month_date("block_time").alias("month")).groupBy("nft_id").agg(
        F.collect_list(F.struct("month", "paid")).alias("payments")
    )
    loans = (
        loan_openings(ledger).select("nft_id", month_date("opened_at").alias("opened"))
        .join(agreed_terms(ledger), "nft_id").join(closed, "nft_id", "left").join(paid, "nft_id", "left")
    )
    mark = lambda c: F.struct(F.col(c).alias("month"), F.lit(0).cast(DEC).alias("paid"))
    marks = F.concat(F.array(mark("opened"), mark("closed")), F.coalesce("payments", F.array().cast(f"array<struct<month:date,paid:{DEC}>>")))
    steps = loans.select("nft_id", "opened", "closed", "principal", "agreed", F.explode(marks).alias("m")).where(F.col("m.month").isNotNull())
    steps = steps.groupBy("nft_id", "opened", "closed", "principal", "agreed", F.greatest("m.month", "opened").alias("month")).agg(
        F.sum("m.paid").alias("paid")
    )
    by_month = Window.partitionBy("nft_id").orderBy("month")
    so_far = F.sum("paid").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("double")
    unpaid = F.greatest(F.lit(1.0) - so_far / F.col("agreed").cast("double"), F.lit(0.0))
    is_open = F.col("closed").isNull() | (F.col("month") < F.col("closed"))
    steps = steps.withColumn("value", F.when(is_open, F.col("principal").cast("double") * unpaid).otherwise(0.0))
    change = F.col("value") - F.lag("value", 1, 0.0).over(by_month)
    return steps.select("month", change.alias("change")).groupBy("month").agg(F.sum("change").alias("loans"))


def pool_balance_sheet_monthly(spark: SparkSession, source) -> DataFrame:
    """At each month's end: the pool's cash and loans against what share holders
    can claim, from the first to the last month in which shares were minted.

    Loans without recorded terms count as nothing.  A month without a priced
    transaction keeps the share price before it.
    """
    ledger = as_ledger(spark, source)
    cfg = ledger.cfg
    flows = pool_flows(ledger).groupBy(month_date("block_time").alias("month")).agg(
        F.sum(F.col("cash_in") - F.col("cash_out")).cast(DEC).alias("cash"),
        F.sum(F.col("minted") - F.col("burnt")).cast(DEC).alias("supply"),
        F.sum("money").alias("money"), F.sum("shares").alias("shares"), F.sum("mints").alias("mints"),
    )
    both = flows.join(loan_value_changes(ledger), "month", "full")
    sheet = calendar_spine(both, "month", "month", unit="month").join(both, "month", "left")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = Window.orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    sheet = sheet.withColumn("price", price_of(cfg)).select(
        "month",
        scale_amount(total("cash"), cfg.stable_decimals).alias("cash_usdc"),
        # The changes cancel out to a rounding error once all loans are closed.
        F.greatest(scale_amount(F.round(total("loans"), 2), cfg.stable_decimals), F.lit(0.0)).alias("loans_usdc"),
        scale_amount(total("supply"), cfg.share_decimals).alias("shares"),
        F.last("price", ignorenulls=True).over(so_far).alias("share_price"),
        ((F.sum("mints").over(so_far) > 0) & (F.sum("mints").over(to_come) > 0)).alias("in_span"),
    )
    claims = F.col("shares") * F.col("share_price")
    return sheet.where("in_span").select(
        "month", "cash_usdc", "loans_usdc", "shares", "share_price", claims.alias("claims_usdc"),
        (F.col("cash_usdc") + F.col("loans_usdc") - claims).alias("surplus_usdc"),
    )
