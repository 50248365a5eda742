"""Report queries on small made-up banks whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

from ledgerline.plans import quality, reports, risk
from ledgerline.plans.bank import Bank
from tests.builders import account, customer, money, ratio, tx, write_bank


def _loan(loan_id, owner, balance, dpd=0):
    return {"loan_id": loan_id, "customer_id": owner, "outstanding_balance": money(balance), "utilisation_ratio": ratio(0.5),
            "days_past_due": dpd, "missed_payments_12m": 0}


def test_orphans_are_counted_per_row_and_nulls_are_none(spark, scratch):
    write_bank(spark, scratch, customers=[customer("C1"), customer(" ")],
               accounts=[account("A1", "C1"), account("A2", "C9"), account("A3", None), account("A4", " ")],
               transactions=[tx("T1", "A1", "2025-01-01", 1, 1), tx("T2", "A9", "2025-01-01", 1, 2),
                             tx("T2", "A9", "2025-01-01", 1, 2), tx("T3", None, "2025-01-01", 1, 3)],
               loans=[_loan("L1", "C1", 10)])
    rows = {r.child: (r.child_rows, r.orphan_rows) for r in quality.referential_integrity(spark, scratch).collect()}
    assert rows == {"accounts.customer_id": (4, 2), "loans.customer_id": (1, 0), "loan_snapshots.customer_id": (0, 0),
                    "loan_snapshots.loan_id": (0, 0), "account_transactions.account_id": (4, 2),
                    "balance_snapshots.account_id": (0, 0)}


def test_flows_count_up_to_the_snapshot_day(spark, scratch):
    write_bank(spark, scratch, customers=[customer("C1")], accounts=[account("A1", "C1"), account("A2", "C1")],
               transactions=[tx("T1", "A1", "2025-01-31", 100, 1), tx("T2", "A2", "2025-02-01", -30, 2),
                             tx("T3", "A1", "2025-01-05", -5, 3, reversed_=1)])
    days = [dt.date(2025, 1, 30), dt.date(2025, 1, 31), dt.date(2025, 2, 28)]
    markers = spark.createDataFrame([("C1", d) for d in days], "customer_id string, snapshot_date date")
    rows = risk.build_flows_to_date(Bank(spark, scratch), markers).orderBy("snapshot_date").collect()
    assert [(r.inflows_to_date, r.outflows_to_date) for r in rows] == [(0, 0), (100, 0), (100, 30)]


def test_control_totals_and_arrears_buckets_leave_unknown_customers_out(spark, scratch):
    write_bank(spark, scratch, customers=[customer("C1"), customer("C2")],
               loans=[_loan("L1", "C1", 10), _loan("L2", "C1", 20, dpd=45), _loan("L3", "C9", 1000, dpd=45)])
    totals = {r.control: (r.reported, r.source, r.passed) for r in reports.control_totals(spark, scratch).collect()}
    assert totals == {"customers": (1, 1, True), "exposure": (30, 30, True)}
    buckets = {r.dpd_bucket: (r.loans, r.exposure) for r in reports.dpd_buckets(spark, scratch).collect()}
    assert buckets["0"] == (1, 10) and buckets["30-59"] == (1, Decimal(20)) and sum(n for n, _ in buckets.values()) == 2


def test_band_moves_and_default_rates(spark):
    jan, feb = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    scored = spark.createDataFrame(
        [("L1", jan, 1, 0), ("L1", feb, 3, 1), ("L2", jan, 1, None), ("L2", feb, 3, 0), ("L3", feb, 2, None)],
        "loan_id string, snapshot_date date, risk_band_key int, defaulted_next_12m int")
    assert [tuple(r) for r in risk.build_risk_band_migration(scored).collect()] == [("2025-02", "Low", "High", 2)]
    rates = {(r.year_month, r.risk_band): tuple(r)[2:] for r in risk.build_band_default_backtest(scored).collect()}
    assert rates == {("2025-01", "Low"): (2, 1, 0, 0.0), ("2025-02", "High"): (2, 2, 1, 0.5), ("2025-02", "Medium"): (1, 0, 0, None)}
