"""Reconciliation, running balances and month-end balances on hand-built accounts."""

import datetime as dt
from decimal import Decimal

from ledgerline.plans.bank import Bank
from ledgerline.plans.ledger import build_period_end_balances, build_reconciliation, build_running_balance
from tests.builders import account, money, tx, write_bank

D = dt.date(2025, 1, 31)


def _bank(spark, scratch):
    # Made-up accounts, each opening at 100.00, covering every reconciliation case.
    accounts = [account(f"A{i}", "C1", 100) for i in range(1, 8)]
    txs = [tx("T1", "A1", "2025-01-02", 50, 1), tx("T2", "A1", "2025-01-03", -20, 2),
           tx("T3", "A2", "2025-01-02", 0.01, 3), tx("T4", "A3", "2025-01-02", 0.02, 4),
           tx("T5", "A5", "2025-01-02", 50, 5, reversed_=1), tx("T6", "A7", "2025-01-02", 50, 6)]
    snaps = [{"snapshot_date": D, "account_id": a, "closing_balance": money(c), "ingest_seq": i}
             for i, (a, c) in enumerate([("A1", 130), ("A2", 100), ("A3", 100), ("A4", 100), ("A5", 100),
                                         ("A6", None)])]
    # A1 also has an older snapshot delivered later: the newest date still wins.
    snaps.append({"snapshot_date": dt.date(2024, 12, 31), "account_id": "A1", "closing_balance": money(1),
                  "ingest_seq": 99})
    write_bank(spark, scratch, accounts=accounts, transactions=txs, balances=snaps)
    return Bank(spark, scratch)


def test_reconciliation_cases(spark, scratch):
    bank = _bank(spark, scratch)
    got = {r.account_id: (r.difference, r.status) for r in build_reconciliation(bank).collect()}
    assert got == {"A1": (Decimal("0.00"), "PASS"), "A2": (Decimal("0.01"), "PASS"),
                   "A3": (Decimal("0.02"), "FAIL"), "A4": (Decimal("0.00"), "PASS"),
                   "A5": (Decimal("0.00"), "PASS"), "A6": (None, "FAIL")}
    with_reversed = {r.account_id: r.status for r in build_reconciliation(bank, include_reversed=True).collect()}
    assert with_reversed["A5"] == "FAIL"
    missing = {r.account_id: r.status for r in build_reconciliation(bank, keep_missing=True).collect()}
    assert missing["A7"] == "NO_SNAPSHOT"


def test_running_balance_orders_by_date_then_id(spark, scratch):
    accounts = [account("A1", "C1", 100)]
    txs = [tx("T9", "A1", "2025-01-01", 5, 1), tx("T2", "A1", "2025-01-02", -10, 2),
           tx("T1", "A1", "2025-01-02", 20, 3), tx("T3", "A1", "2025-01-01", 1, 4, reversed_=1),
           tx("T4", "A1", "oops", 1, 5)]
    write_bank(spark, scratch, accounts=accounts, transactions=txs)
    got = [(r.transaction_id, r.balance_after) for r in
           build_running_balance(Bank(spark, scratch)).orderBy("transaction_date", "transaction_id").collect()]
    assert got == [("T9", money(105)), ("T1", money(125)), ("T2", money(115))]


def test_period_end_balances_carry_idle_months(spark, scratch):
    accounts = [account("A1", "C1", 100, open_date=dt.date(2026, 3, 15))]
    txs = [tx("T1", "A1", "2026-01-10", 7, 1), tx("T2", "A1", "2026-05-02", -2, 2)]
    write_bank(spark, scratch, accounts=accounts, transactions=txs)
    got = [(r.month_end, r.closing_balance) for r in
           build_period_end_balances(Bank(spark, scratch)).orderBy("month_end").collect()]
    assert got == [(dt.date(2026, 3, 31), money(107)), (dt.date(2026, 4, 30), money(107)),
                   (dt.date(2026, 5, 31), money(105)), (dt.date(2026, 6, 30), money(105))]
