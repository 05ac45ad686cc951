"""Reports that read each ledger table once."""

import pytest

from ledgerlens.plans import holders, loans, reports

# Columns that only this table has together.
COLUMNS = {"event_logs": ["topic0#"], "chain_txs": ["gas_used#"], "token_transfers": ["contract_address#", "value#"]}


@pytest.mark.parametrize("report, table", [
    (reports.pool_apr_daily, "event_logs"),
    (reports.deposits_daily, "token_transfers"),
    (holders.depositor_cohorts_monthly, "chain_txs"),
    (loans.protocol_summary_monthly, "chain_txs"),
    (loans.protocol_summary_monthly, "token_transfers"),
])
def test_a_table_is_read_once(spark, sf_tiny, report, table):
    plan = report(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and all(c in line for c in COLUMNS[table]) for line in plan.splitlines()) == 1
