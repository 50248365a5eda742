"""Plan properties that matter at scale: no Python evaluation, pruned and pushed scans,
no single-task window over a large table."""

import os
import re

import pytest

from ledgerline.plans import ledger, quality, reports, risk, silver, star
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(silver.transaction_dedup(spark, os.path.join(data_root(), "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("category" not in s and "channel" not in s for s in schemas)


def test_windows_over_transactions_are_partitioned(spark):
    plan = _plan(ledger.running_balance(spark, os.path.join(data_root(), "sf0.001")))
    assert "SinglePartition" not in plan
    assert "_rs_part" in plan


def _scans(plan, table):
    return len(re.findall(rf"FileScan parquet [^\n]*/{table}\.parquet", plan))


def test_arrears_buckets_read_no_transactions(spark):
    assert _scans(_plan(reports.dpd_buckets(spark, os.path.join(data_root(), "sf0.001"))), "account_transactions") == 0


@pytest.mark.parametrize("job", [risk.executive_risk_mi, risk.risk_band_summary, reports.outcome_monitoring,
                                 reports.control_totals, reports.region_entitlement_filter], ids=lambda j: j.__name__)
def test_unranked_reports_write_no_rank_table(spark, job):
    assert "materialized" not in _plan(job(spark, os.path.join(data_root(), "sf0.001")))


def test_foreign_keys_scan_each_child_once(spark):
    plan = _plan(quality.referential_integrity(spark, os.path.join(data_root(), "sf0.001")))
    assert _scans(plan, "account_transactions") == 1 and _scans(plan, "balance_snapshots") == 1


def test_star_join_shuffles_transactions_for_one_join(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(star.transaction_star_join(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle for the deduplication, one each for the facts, accounts and customers, one for the owned accounts.
    assert plan.count("Exchange hashpartitioning") == 5
