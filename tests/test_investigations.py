"""Overdrafts, broken balances, score explanations, training history, expected losses and the masked copy.

All customers, loans and accounts are made up for the tests.
"""

import datetime as dt
import os
import random

import pytest

from ledgerline.plans.balances import build_overdraft_episodes, build_reconciliation_break_trace
from ledgerline.plans.bank import Bank
from ledgerline.plans.development import COPIED, development_copy, write_development_copy
from ledgerline.plans.loan_insight import build_default_training_set, build_expected_default_exposure, build_risk_score_explanation
from ledgerline.plans.quality import referential_integrity
from ledgerline.sources.raw import RawTables
from tests.builders import account, customer, money, ratio, tx, write_bank
from tests.conftest import data_root


def _snap(loan, date, seq, dpd=0, utilisation=0.5, label=None, missed=0, owner="C1", balance=100):
    return {"loan_id": loan, "customer_id": owner, "snapshot_date": dt.date.fromisoformat(date), "outstanding_balance": money(balance),
            "credit_limit": money(200), "utilisation_ratio": ratio(utilisation), "days_past_due": dpd, "missed_payments_12m": missed,
            "defaulted_next_12m": label, "ingest_seq": seq}


def test_overdrafts_last_until_the_balance_is_back(spark, scratch):
    write_bank(spark, scratch, accounts=[account("A1", "C1", 100), account("A2", None, -5, dt.date(2026, 6, 29)), account("A3", "C1", 0),
                                         account("A4", "C1", -1, dt.date(2026, 7, 1))], transactions=[
        tx("T1", "A1", "2024-06-01", -90, 1), tx("T2", "A1", "2025-01-01", -20, 2), tx("T3", "A1", "2025-01-03", -5, 3),
        tx("T4", "A1", "2025-01-05", 15, 4), tx("T5", "A1", "2025-01-05", -900, 5), tx("T6", "A1", "2025-01-05", 900, 6),
        tx("T7", "A1", "2025-01-06", -1, 7), tx("T8", "A1", "2025-01-07", 50, 8), tx("T9", "A1", "not a date", -900, 9),
        tx("T10", "A1", "2025-02-01", -900, 10, reversed_=1)])
    rows = sorted((r.account_id, r.customer_id, str(r.start_date), str(r.end_date), r.days, int(r.lowest_balance), r.ongoing)
                  for r in build_overdraft_episodes(Bank(spark, scratch)).collect())
    assert rows == [("A1", "C1", "2025-01-01", "2025-01-04", 4, -15, False), ("A1", "C1", "2025-01-06", "2025-01-06", 1, -1, False),
                    ("A2", None, "2026-06-29", "2026-06-30", 2, -5, True)]


def test_breaks_are_explained_by_undated_movements(spark, scratch):
    balance = lambda name, month, amount, seq: {"account_id": name, "snapshot_date": dt.date(2025, month, 28 if month == 2 else 31),
                                                "closing_balance": money(amount), "ingest_seq": seq}
    write_bank(spark, scratch, accounts=[account(a, "C1", 100) for a in ("A1", "A2", "A3")], transactions=[
        tx("T1", "A1", "31/02/2025", -30, 1), tx("T2", "A2", "2025-01-05", 10, 2)], balances=[
        balance("A1", 1, 100, 1), balance("A1", 2, 70, 2), balance("A1", 3, 99, 3), balance("A1", 3, 70, 4),
        balance("A2", 1, 100, 5), balance("A2", 2, None, 6), balance("A2", 3, 110, 7), balance("A3", 1, 100.01, 8)])
    rows = {r.account_id: (r.first_break.month, int(r.first_difference), r.broken_months, int(r.last_difference), r.still_broken,
                           int(r.undated_movement), r.explained_by_undated) for r in build_reconciliation_break_trace(Bank(spark, scratch)).collect()}
    assert rows == {"A1": (2, 30, 2, 30, True, -30, True), "A2": (1, 10, 1, 0, False, 0, False)}


def test_the_driver_behind_a_rise(spark, scratch):
    write_bank(spark, scratch, customers=[customer("C1")], loan_snaps=[
        _snap("L1", "2025-01-31", 1), _snap("L1", "2025-02-28", 2, dpd=9, utilisation=0.55), _snap("L1", "2025-03-31", 3, dpd=None),
        _snap("L1", "2025-04-30", 4, dpd=90), _snap("L1", "2025-05-31", 5, dpd=90, utilisation=0.4)])
    rows = [(r.snapshot_date.month, float(r.risk_score), r.previous_score and float(r.previous_score), r.main_driver)
            for r in build_risk_score_explanation(Bank(spark, scratch)).orderBy("snapshot_date").collect()]
    assert rows == [(1, 21.0, None, None), (2, 25.6, 21.0, "arrears"), (4, 46.0, None, None), (5, 41.8, 46.0, None)]


def test_training_rows_know_nothing_of_later_days(spark, scratch):
    late = tx("T2", "A1", "2025-03-01", -7, 2) | {"received_at": dt.datetime(2025, 4, 1)}
    write_bank(spark, scratch, accounts=[account("A1", "C1")], transactions=[
        tx("T1", "A1", "2025-01-01", 10, 1), late, tx("T3", "A1", "2025-03-31", -2, 3), tx("T4", "A1", "2025-04-01", -100, 4)], loan_snaps=[
        _snap("L1", "2024-10-02", 1, dpd=80, utilisation=0.1),  # one day too old for the worst arrears
        _snap("L1", "2025-03-31", 2, dpd=5, label=0), _snap("L1", "2025-04-01", 3, label=1)])
    rows = [(r.previous_utilisation and float(r.previous_utilisation), r.worst_dpd_180d, int(r.inflows_90d), int(r.outflows_90d), r.defaulted_next_12m)
            for r in build_default_training_set(Bank(spark, scratch)).orderBy("snapshot_date").collect()]
    assert rows == [(0.1, 5, 10, 2, 0), (0.5, 5, 0, 109, 1)]


def _pooled(points):
    """Least-squares probabilities that never fall, by merging neighbours that would."""
    pools = []
    for score, label in sorted(points):
        pools.append([label, 1, [score]])
        if len(pools) > 1 and pools[-2][2][-1] == score:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + 1, pools[-1][2]]
    done = []
    for pool in pools:
        done.append(pool)
        while len(done) > 1 and done[-2][0] * done[-1][1] >= done[-1][0] * done[-2][1]:
            last = done.pop()
            done[-1] = [done[-1][0] + last[0], done[-1][1] + last[1], done[-1][2] + last[2]]
    return {score: total / count for total, count, scores in done for score in scores}


def test_default_probability_never_falls_with_the_score(spark, scratch):
    rng = random.Random(5)
    snaps = []
    for i in range(120):
        utilisation = rng.randrange(40) / 40
        snaps.append(_snap(f"L{i}", "2025-01-31", i, utilisation=utilisation, label=int(rng.random() < utilisation)))
    snaps += [_snap("new", "2025-01-31", 200, utilisation=2), _snap("blank", "2025-01-31", 201, dpd=None, label=1)]
    write_bank(spark, scratch, customers=[customer("C1")], loan_snaps=snaps)
    rows = {r.loan_id: r for r in build_expected_default_exposure(Bank(spark, scratch)).collect()}
    want = _pooled([(rows[s["loan_id"]].risk_score, s["defaulted_next_12m"]) for s in snaps[:120]])
    for snap in snaps[:120]:
        row = rows[snap["loan_id"]]
        assert row.default_probability == pytest.approx(want[row.risk_score])
        assert row.expected_default_exposure == pytest.approx(100 * want[row.risk_score])
    assert rows["new"].default_probability == pytest.approx(max(want.values())) and rows["blank"].default_probability is None
    assert sum(rows[f"L{i}"].default_probability for i in range(120)) == pytest.approx(sum(s["defaulted_next_12m"] for s in snaps[:120]))


def test_no_outcomes_give_no_probability(spark, scratch):
    write_bank(spark, scratch, customers=[customer("C1")], loan_snaps=[_snap("L1", "2025-01-31", 1)])
    row, = build_expected_default_exposure(Bank(spark, scratch)).collect()
    assert (row.default_probability, row.expected_default_exposure) == (None, None)


def test_development_copy_hides_keys_and_keeps_links(spark, scratch):
    root = os.path.join(data_root(), "odd")
    copy = write_development_copy(RawTables(spark, root), os.path.join(scratch, "one"), "made-up secret")
    again = write_development_copy(RawTables(spark, root), os.path.join(scratch, "two"), "made-up secret")
    assert referential_integrity(spark, copy.root).collect() == referential_integrity(spark, root).collect()
    for name in COPIED:
        assert copy.table(name).exceptAll(again.table(name)).isEmpty() and copy.table(name).count() == RawTables(spark, root).table(name).count()
    original = {r[0] for r in RawTables(spark, root).customers.select("customer_id").collect() if (r[0] or "").strip(" ")}
    found = copy.customers.select("customer_id", "full_name", "birth_year").collect()
    assert not original & {r.customer_id for r in found} and {(r.full_name, r.birth_year) for r in found} == {("REMOVED", None)}
    assert len(original) == len({r.customer_id for r in found if (r.customer_id or "").strip(" ")})
    listed = development_copy(spark, root, out_dir=scratch)
    assert listed.count() == copy.transactions.count()
    assert listed.join(copy.transactions, "transaction_id").filter("transaction_id NOT RLIKE '^ *$'").isEmpty()  # another secret
