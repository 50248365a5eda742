"""Rolling cash-flow measures on a hand-built customer."""

from decimal import Decimal

from ledgerline.plans.bank import Bank
from ledgerline.plans.measures import savings_rate
from tests.builders import account, customer, tx, write_bank


def _bank(spark, scratch):
    # Made-up customer: net 100 in January, 200 in February, nothing in March, 600 in April 2026.
    txs = [tx("T1", "A1", "2026-01-10", 100, 1), tx("T2", "A1", "2026-02-10", 250, 2),
           tx("T3", "A1", "2026-02-11", -50, 3), tx("T4", "A1", "2026-04-01", 600, 4)]
    write_bank(spark, scratch, customers=[customer("C1")], accounts=[account("A1", "C1")], transactions=txs)
    return Bank(spark, scratch)


def test_savings_rate(spark):
    df = spark.createDataFrame([(100.0, 75.0), (100.0, None), (None, 50.0), (0.0, 5.0)],
                               "inflows double, outflows double")
    got = [r[0] for r in df.select(savings_rate()).collect()]
    assert got == [0.25, 1.0, None, None]


def test_customer_flows_date_bounds(spark, scratch):
    from ledgerline.plans.risk import build_customer_flows

    # Made-up customer with one undated credit and a customer without accounts.
    txs = [tx("T1", "A1", "2026-01-10", 100, 1), tx("T2", "A1", "2026-02-10", -30, 2),
           tx("T3", "A1", "not a date", 5, 3), tx("T4", "A1", "2026-03-01", 7, 4, reversed_=1)]
    write_bank(spark, scratch, customers=[customer("C1"), customer("C2")], accounts=[account("A1", "C1")],
               transactions=txs)
    bank = Bank(spark, scratch)
    unbounded = {r.customer_id: (r.inflows, r.outflows) for r in build_customer_flows(bank).collect()}
    assert unbounded == {"C1": (Decimal("105.00"), Decimal("30.00")), "C2": (Decimal("0.00"), Decimal("0.00"))}
    january = {r.customer_id: (r.inflows, r.outflows)
               for r in build_customer_flows(bank, "2026-01-01", "2026-01-31").collect()}
    assert january["C1"] == (Decimal("100.00"), Decimal("0.00"))
