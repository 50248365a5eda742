"""The refreshed monthly cash flow equals a full rebuild; the transactions are made up for the test."""

import os
import random

import pytest

from ledgerline.plans.bank import Bank
from ledgerline.plans.cashflow_refresh import cashflow_incremental_refresh, changed_months, refresh_monthly_cashflow
from tests.builders import account, customer, tx, write_bank


def test_changes_are_named(spark, scratch):
    write_bank(spark, scratch, customers=[customer("C1")], accounts=[account("A1", "C1")], transactions=[
        tx("T1", "A1", "2025-01-05", 10, 5), tx("T2", "A1", "2025-02-05", -3, 6),
        tx("T1", "A1", "2025-03-05", 10, 1), tx("T3", "A1", "2025-02-09", 4, 7), tx("T3", "A1", "2025-02-09", 4, 7)])
    bank = Bank(spark, scratch)
    batch = lambda where: bank.raw.transactions.filter(where)
    before = refresh_monthly_cashflow(bank, batch("ingest_seq IN (5, 6)"), os.path.join(scratch, "out"))
    after = refresh_monthly_cashflow(bank, batch("ingest_seq IN (1, 7)"), os.path.join(scratch, "out"))
    number = lambda value: None if value is None else int(value)
    found = sorted((r.year_month, r.change, *map(number, r[3:])) for r in changed_months(before, after).collect())
    assert found == [("2025-01", "removed", 10, None, 0, None), ("2025-02", "changed", 0, 4, 3, 3), ("2025-03", "added", None, 10, None, 0)]
