"""Vintages, churn, rankings, fairness, daily windows and the measure cube on hand-made rows.

All customers, loans and accounts are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline.plans.bank import Bank
from ledgerline.plans.outcomes import (build_account_churn_signals, build_arrears_vintage_curves, build_champion_challenger_test,
                                       build_score_fairness_test, compare_rankings)
from tests.builders import account, customer, money, ratio, write_bank


def _snap(loan, date, dpd, seq, owner="C1", label=None, utilisation=0.5, missed=0):
    return {"loan_id": loan, "customer_id": owner, "snapshot_date": dt.date.fromisoformat(date), "outstanding_balance": money(100),
            "credit_limit": money(200), "utilisation_ratio": ratio(utilisation), "days_past_due": dpd, "missed_payments_12m": missed,
            "defaulted_next_12m": label, "ingest_seq": seq}


def test_vintage_curves_count_a_loan_from_its_first_arrears_on(spark, scratch):
    write_bank(spark, scratch, loan_snaps=[
        _snap("L1", "2025-01-31", 0, 1), _snap("L1", "2025-03-31", 30, 2), _snap("L1", "2025-04-30", 0, 3),
        _snap("L2", "2025-01-31", 90, 4), _snap("L2", "2025-01-31", None, 5), _snap("L3", "2025-04-30", 31, 6)])
    rows = {(r.cohort, r.months_on_book): (r.loans, r.ever_30_plus_dpd, r.share)
            for r in build_arrears_vintage_curves(Bank(spark, scratch)).collect()}
    assert rows == {("2025-01", 0): (2, 0, 0.0), ("2025-01", 1): (2, 0, 0.0), ("2025-01", 2): (2, 1, 0.5), ("2025-01", 3): (2, 1, 0.5),
                    ("2025-04", 0): (1, 1, 1.0)}


def test_churn_signals_follow_the_run_of_falls_before_the_turn(spark, scratch):
    balances, statuses, seq = [], [], iter(range(1, 1000))

    def history(name, amounts, marks):
        for month, amount in enumerate(amounts, 1):
            balances.append({"account_id": name, "snapshot_date": dt.date(2025, month, 28), "closing_balance": money(amount), "ingest_seq": next(seq)})
        for month, status in marks:
            statuses.append({"account_id": name, "snapshot_date": dt.date(2025, month, 28), "status": status, "ingest_seq": next(seq)})

    history("A1", [50, 90, 80, 70, 60, 10], [(1, "Active"), (6, "Dormant"), (7, "Closed")])
    history("A2", [90, None, 70, 60, 50], [(1, "Active"), (6, "Closed")])  # the gap ends the run after two falls
    history("A3", [90, 80, 70, 60], [(5, "Dormant")])  # the first status is no turn
    history("A4", [90, 80, 70, 70], [(1, "Active"), (5, "Closed")])  # equal is not lower
    history("A5", [90, 80, 70, 60], [(1, "Active"), (5, "Closed")])
    statuses.append({"account_id": "A5", "snapshot_date": dt.date(2025, 5, 28), "status": "Active", "ingest_seq": next(seq)})
    write_bank(spark, scratch, accounts=[account("A1", "C1")], balances=balances, statuses=statuses)
    found = build_account_churn_signals(Bank(spark, scratch))
    rows = sorted((r.account_id, r.customer_id, r.status_date.month, r.previous_status, r.status, r.falling_months,
                   int(r.balance_before_fall), int(r.last_balance)) for r in found.collect())
    assert rows == [("A1", "C1", 6, "Active", "Dormant", 3, 90, 60), ("A1", "C1", 7, "Dormant", "Closed", 4, 90, 10)]
    two = build_account_churn_signals(Bank(spark, scratch), min_falling=2).collect()
    assert {r.account_id for r in two} == {"A1", "A2"} and {r.customer_id for r in two if r.account_id == "A2"} == {None}


def test_ranking_measures_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(model, float(rng.randrange(8)), int(rng.random() < 0.2), money(rng.randrange(3)), f"L{i % 40}", dt.date(2025, 1, 1 + i // 40))
            for model in ("a", "b") for i in range(150)]
    rows += [("one", 1.0, 1, money(1), "L1", dt.date(2025, 1, 1))]
    schema = "model string, value double, label int, outstanding_balance decimal(18,2), loan_id string, snapshot_date date"
    got = {r.model: r for r in compare_rankings(spark.createDataFrame(rows, schema).repartition(5)).collect()}
    for model in ("a", "b"):
        own = [r for r in rows if r[0] == model]
        hits, others = [r[1] for r in own if r[2]], [r[1] for r in own if not r[2]]
        auc = sum((h > o) + (h == o) / 2 for h in hits for o in others) / (len(hits) * len(others))
        best = sorted(own, key=lambda r: (-r[1], -r[3], r[4], r[5]))[:8]
        assert (got[model].scored, got[model].defaults, got[model].top_5pct_defaults) == (150, len(hits), sum(r[2] for r in best))
        assert got[model].auc == pytest.approx(auc)
    assert (got["one"].auc, got["one"].top_5pct_defaults) == (None, 1)


def test_comparison_without_later_snapshots_keeps_both_models(spark, scratch):
    write_bank(spark, scratch, customers=[customer("C1")], loan_snaps=[_snap("L1", "2025-01-31", 0, 1, label=1)])
    rows = sorted(map(tuple, build_champion_challenger_test(Bank(spark, scratch)).collect()))
    assert rows == [("rule_score", 0, 0, None, 0), ("trained_model", 0, 0, None, 0)]


def test_fairness_gaps_compare_with_all_rows(spark, scratch):
    bad = {"dpd": 90, "utilisation": 1.0, "missed": 4}
    write_bank(spark, scratch, customers=[customer("C1", "North"), customer("C2", None)], loan_snaps=[
        _snap("L1", "2025-01-31", seq=1, label=0, **bad), _snap("L2", "2025-01-31", 0, 2, label=0), _snap("L3", "2025-01-31", 0, 3, label=1),
        _snap("L4", "2025-01-31", 0, 4, "C2", 0), _snap("L5", "2025-01-31", 0, 5, "C2"), _snap("L6", "2025-01-31", None, 6, "C2", 1)])
    rows = {(r.attribute, r.group_value): tuple(r)[2:] for r in build_score_fairness_test(Bank(spark, scratch)).collect()}
    assert set(rows) == {("region", "North"), ("region", None), ("segment", "Core"), ("vulnerability_flag", "0")}
    assert rows["region", "North"] == pytest.approx((3, 1, 0.5, 1.0, 0.5 - 1 / 3, 0.0))
    assert rows["region", None][:4] == (1, 0, 0.0, None) and rows["region", None][5] is None
    assert rows["segment", "Core"][4:] == (0.0, 0.0)
