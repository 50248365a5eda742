"""Releasing the warehouse: staged objects go live together, or not at all."""

import datetime as dt

import pytest

from ledgerline.plans import release
from ledgerline.plans.pipelines import WAREHOUSE_TABLES, publish_warehouse
from tests.builders import account, customer, money, tx, write_bank


def _extracts(spark, folder, amount, owner="C1"):
    # Made-up bank: one account whose balance agrees with its only movement.
    date = dt.date(2025, 1, 31)
    write_bank(spark, folder, customers=[customer("C1")], accounts=[account("A1", owner)],
               transactions=[tx("T1", "A1", "2025-01-10", amount, 1)],
               balances=[{"account_id": "A1", "snapshot_date": date, "closing_balance": money(100 + amount), "ingest_seq": 1}],
               loan_snaps=[{"loan_id": "L1", "customer_id": "C1", "snapshot_date": date, "outstanding_balance": money(5), "ingest_seq": 1}])
    return folder


def _live_amounts(spark, live):
    return [float(r.amount) for r in spark.table(f"{live}.fact_transaction").collect()]


def test_only_sound_releases_go_live(spark, tmp_path, monkeypatch):
    staging, live = "release_staging", "release_live"
    first = release.release_warehouse(spark, _extracts(spark, str(tmp_path / "a"), 10), staging, live)
    assert [(r.check_name, r.value, r.passed, r.released) for r in first.collect()] == [
        (name, 0, True, True) for name in ("duplicate_transaction_ids", "orphan_accounts", "unresolved_facts", "failed_reconciliations")]
    assert _live_amounts(spark, live) == [10.0] and spark.table(f"{live}.balance_reconciliation").first().status == "PASS"

    orphan = _extracts(spark, str(tmp_path / "b"), 20, owner="nobody")
    failed = {r.check_name: r for r in release.release_warehouse(spark, orphan, staging, live).collect()}
    assert failed["orphan_accounts"].value == 1 and not failed["orphan_accounts"].passed
    assert not any(r.released for r in failed.values()) and failed["unresolved_facts"].passed
    assert _live_amounts(spark, live) == [10.0]
    assert release.release_warehouse(spark, orphan, staging, live, allowed=1).first().released
    assert _live_amounts(spark, live) == [20.0]

    good = _extracts(spark, str(tmp_path / "c"), 30)
    monkeypatch.setattr(release, "view_sql", lambda database: {"broken": "SELECT no_such_column"})
    with pytest.raises(Exception, match="no_such_column"):
        release.release_warehouse(spark, good, staging, live)
    assert _live_amounts(spark, live) == [20.0] and spark.table(f"{live}.dim_account").first().customer_key is None
    monkeypatch.undo()
    with pytest.raises(Exception, match="no_such_column"):
        monkeypatch.setattr(release, "view_sql", lambda database: {"broken": "SELECT no_such_column"})
        release.go_live(spark, staging, "release_new")
    assert not any(spark.catalog.tableExists(f"release_new.{name}") for name in WAREHOUSE_TABLES)


def test_checks_measure_the_staged_tables_themselves(spark, tmp_path):
    publish_warehouse(spark, _extracts(spark, str(tmp_path / "a"), 10), "altered", tables_under=str(tmp_path / "tables"))
    spark.table("altered.fact_transaction").write.insertInto("altered.fact_transaction")
    spark.table("altered.fact_balance_snapshot").selectExpr("balance_snapshot_key", "account_id", "7L AS account_key", "snapshot_date_key",
                                                            "closing_balance").write.insertInto("altered.fact_balance_snapshot")
    found = {r.check_name: r.value for r in release.release_checks(spark, "altered").collect()}
    assert found["duplicate_transaction_ids"] == 1 and found["unresolved_facts"] == 1 and found["failed_reconciliations"] == 1


def test_live_tables_with_other_columns_are_left_alone(spark, tmp_path):
    publish_warehouse(spark, _extracts(spark, str(tmp_path / "a"), 10), "changed_staging", tables_under=str(tmp_path / "tables"))
    spark.sql("CREATE DATABASE IF NOT EXISTS changed_live")
    spark.range(2).write.mode("overwrite").saveAsTable("changed_live.dim_risk_band")
    with pytest.raises(ValueError, match="changed_live.dim_risk_band"):
        release.go_live(spark, "changed_staging", "changed_live")
    assert spark.table("changed_live.dim_risk_band").count() == 2 and not spark.catalog.tableExists("changed_live.dim_date")


def test_publishing_after_a_release_leaves_the_staged_tables_alone(spark, tmp_path):
    folder = _extracts(spark, str(tmp_path / "a"), 10)
    publish_warehouse(spark, folder, "again_live")
    assert release.release_warehouse(spark, folder, "again_staging", "again_live").first().released
    publish_warehouse(spark, _extracts(spark, str(tmp_path / "b"), 20), "again_live")
    assert _live_amounts(spark, "again_live") == [20.0] and _live_amounts(spark, "again_staging") == [10.0]
