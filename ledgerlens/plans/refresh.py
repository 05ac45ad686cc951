"""Refreshing every protocol report into its own table, resuming after a stop.

Each report is written to a new attempt folder and then committed with a
marker naming that folder; repeating a run skips what it committed, and nothing
is ever overwritten.  The ledger is read once per report; with an ingested
ledger (``unique_events=True``) no report needs to deduplicate.
"""

from __future__ import annotations

import uuid
from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import holders, loans, reports, views
from ledgerlens.session import run_dir
from ledgerlens.sources.ledger import as_ledger, path_exists
from ledgerlens.sources.store import read_text, write_text

PROTOCOL_REPORTS: Mapping[str, Callable] = {
    "inflow_split_daily": reports.inflow_split_daily,
    "inflow_split_weekly": reports.inflow_split_weekly,
    "deposits_daily": reports.deposits_daily,
    "early_repayments_daily": reports.early_repayments_daily,
    "defaulted_loans": reports.defaulted_loans,
    "redemption_queue_daily": reports.redemption_queue_daily,
    "pool_apr_daily": reports.pool_apr_daily,
    "latest_contract_logs": reports.latest_contract_logs,
    "total_repaid_daily": loans.total_repaid_daily,
    "deposits_daily_distinct": holders.deposits_daily_distinct,
    "share_supply_daily": views.share_supply_daily,
    "payment_totals_daily": views.payment_totals_daily,
    "loan_book_daily": loans.loan_book_daily,
    "protocol_summary_monthly": loans.protocol_summary_monthly,
    "pool_apr_calendar": loans.pool_apr_calendar,
}


def refresh_reports(
    spark: SparkSession, source, output_root: str, run_id: str, selected: Mapping[str, Callable] = PROTOCOL_REPORTS
) -> DataFrame:
    """Write each report that ``run_id`` has not committed yet; return (report,
    path, rows).  Repeat a stopped run with its id to finish it; give a new id
    to report on a ledger that has grown."""
    ledger = as_ledger(spark, source)
    rows = []
    for name, fn in selected.items():
        folder = f"{output_root}/{name}/{run_id}"
        marker = f"{folder}/_COMMITTED"
        if not path_exists(spark, marker):
            attempt = f"{folder}/attempt-{uuid.uuid4().hex}"
            fn(spark, ledger).write.mode("errorifexists").parquet(attempt)
            write_text(spark, marker, attempt)
        path = read_text(spark, marker)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def protocol_reports_refresh(spark: SparkSession, source, output_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Run every protocol report into its own table under ``output_root``."""
    return refresh_reports(spark, source, output_root or run_dir(spark, "reports"), run_id or uuid.uuid4().hex)
