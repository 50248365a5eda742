"""Quality report counters and the planted-defect proof against direct counts."""

import datetime as dt
import os

import pytest

from ledgerline.plans import quality
from ledgerline.plans.bank import Bank
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_counters_match_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    when = dt.datetime(2026, 7, 1, 6, 30)
    got = quality.data_quality_report(spark, root, seed=7, run_time=when).first().asDict()
    assert got.pop("run_timestamp_utc") == when and got.pop("seed") == 7
    con = duck_for(root)
    rel = con.sql(quality.DATA_QUALITY_REPORT_COUNTERS_SQL)
    want = dict(zip(rel.columns, rel.fetchall()[0]))
    assert got == want


def test_defect_proof_plants_what_it_reports(spark):
    root = os.path.join(data_root(), "odd")
    got = {r.defect: (r.planted, r.detected, r.passed) for r in quality.defect_injection_check(spark, root).collect()}
    con = duck_for(root)
    ids = [r[0] for r in con.sql("SELECT DISTINCT transaction_id FROM account_transactions").fetchall()]
    customers = [r[0] for r in con.sql("SELECT customer_id FROM customers WHERE customer_id IS NOT NULL "
                                       "AND trim(customer_id, ' ') <> ''").fetchall()]
    assert got["duplicate"] == (sum(i.endswith("7") for i in ids),) * 2 + (True,)
    assert got["blank_category"] == (sum(i.endswith("3") for i in ids),) * 2 + (True,)
    assert got["blank_key"] == (sum(c.endswith("5") for c in customers),) * 2 + (True,)


@pytest.mark.parametrize("control, defect", [("first_arrival", "duplicate"), ("impute_category", "blank_category"),
                                             ("reject_blank_keys", "blank_key")])
def test_defect_proof_fails_when_a_control_is_broken(spark, monkeypatch, control, defect):
    bank = Bank(spark, os.path.join(data_root(), "sf0.001"))
    monkeypatch.setattr(quality, control, lambda df, *_: df)
    passed = {r.defect: r.passed for r in quality.build_defect_injection_check(bank).collect()}
    assert not passed[defect]


def test_report_is_written_as_one_json_object(spark, scratch):
    import glob

    root = os.path.join(data_root(), "sf0.001")
    path = os.path.join(scratch, "report")
    back = quality.data_quality_report(spark, root, seed=11, run_time=dt.datetime(2026, 7, 1), path=path)
    parts = [p for p in glob.glob(os.path.join(path, "part-*.json"))]
    assert len(parts) == 1 and len(open(parts[0]).read().strip().splitlines()) == 1
    assert back.count() == 1 and back.first().seed == 11
