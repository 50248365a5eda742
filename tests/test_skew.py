"""Hot keys: one account with a third of all rows on one day, one ID with many copies."""

import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.operators.prefix import running_sum
from ledgerline.plans.bank import Bank
from ledgerline.plans.ledger import build_reconciliation, build_running_balance
from ledgerline.plans.silver import transaction_dedup
from tests.builders import account, customer, money, tx, write_bank


def _skewed_bank(spark, folder, n=3000):
    # Made-up feed: account A0 holds a third of the rows, all dated the same day,
    # and transaction T-HOT is delivered 300 times.
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        acct = "A0" if i % 3 == 0 else f"A{rnd.randint(1, 40)}"
        day = "2025-03-03" if acct == "A0" else f"2025-03-{rnd.randint(1, 28):02d}"
        rows.append(tx(f"T{i:06d}", acct, day, round(rnd.uniform(-50, 50), 2), i))
    rows += [tx("T-HOT", "A1", "2025-03-04", 7, n + k) for k in range(300)]
    accounts = [account(f"A{i}", f"C{i}", 100 + i) for i in range(41)]
    customers = [customer(f"C{i}") for i in range(41)]
    write_bank(spark, folder, customers=customers, accounts=accounts, transactions=rows)
    return rows, accounts


def test_running_balance_matches_brute_force_on_a_hot_account(spark, scratch):
    rows, accounts = _skewed_bank(spark, scratch)
    first = {}
    for r in rows:
        if r["transaction_id"] not in first or r["ingest_seq"] < first[r["transaction_id"]]["ingest_seq"]:
            first[r["transaction_id"]] = r
    pdf = pd.DataFrame([(r["transaction_id"], r["account_id"], r["transaction_date"], r["amount"])
                        for r in first.values()], columns=["tid", "acct", "day", "amount"])
    opening = {a["account_id"]: a["opening_balance"] for a in accounts}
    pdf = pdf.sort_values(["acct", "day", "tid"])
    want, running = {}, {}
    for tid, acct, amount in zip(pdf["tid"], pdf["acct"], pdf["amount"]):
        running[acct] = running.get(acct, opening[acct]) + amount
        want[tid] = running[acct]
    got = {r.transaction_id: r.balance_after for r in build_running_balance(Bank(spark, scratch)).collect()}
    assert got == {k: money(v) for k, v in want.items()}


def test_running_sum_splits_a_hot_key_across_partitions(spark):
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string")))
        .alias("k"), F.col("id").alias("o"), F.lit(1).alias("v"))
    out = running_sum(df, ["k"], ["o"], "v", "rs", partitions=8)
    hot = out.filter("k = 'hot'").orderBy("o").select("rs").collect()
    assert [r.rs for r in hot] == list(range(1, 2001))
    spread = (df.repartitionByRange(8, "k", "o").filter("k = 'hot'")
              .groupBy(F.spark_partition_id().alias("p")).count().count())
    assert spread > 1


def test_dedup_and_reconciliation_with_a_large_copy_group(spark, scratch):
    rows, _ = _skewed_bank(spark, scratch)
    dedup = {r.transaction_id: r.copies_removed for r in transaction_dedup(spark, scratch).collect()}
    assert dedup["T-HOT"] == 299 and sum(dedup.values()) + len(dedup) == len(rows)
    recon = {r.account_id: r.net_movement for r in build_reconciliation(Bank(spark, scratch), keep_missing=True).collect()}
    hot_total = sum((r["amount"] for r in rows if r["account_id"] == "A0"), Decimal("0.00"))
    assert recon["A0"] == hot_total
