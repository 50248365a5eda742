"""Investigations of account balances: overdrawn periods, and where reported balances first broke away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.bank import Bank
from ledgerline.plans.ledger import TOLERANCE, build_period_end_balances
from ledgerline.plans.silver import CLEAN_TRANSACTIONS_CTE
from ledgerline.schemas import MONEY

FIRST_DAY, LAST_DAY = dt.date(2024, 7, 1), dt.date(2026, 6, 30)


# --- Overdrafts ------------------------------------------------------------------

def build_overdraft_episodes(bank: Bank, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Unbroken runs of days on which an account's day-end balance was below zero.

    A balance holds until the account's next day with movements, so idle days need no rows. What an account had
    before ``first`` or before it opened enters on its first day. The windows hold at most one row per day and account.
    """
    begin = F.greatest("open_date", F.lit(first))
    accounts = (bank.raw.accounts.select("account_id", "customer_id", "opening_balance", begin.alias("begin"))
                .filter(F.col("begin") <= F.lit(last)))
    daily = (bank.dated_posted_movements.filter(F.col("transaction_date") <= F.lit(last))
             .groupBy("account_id", "transaction_date").agg(F.sum("amount").alias("moved"))
             .join(accounts.select("account_id", "begin"), "account_id")
             .select("account_id", F.greatest("transaction_date", "begin").alias("day"), "moved"))
    opening = accounts.select("account_id", F.col("begin").alias("day"), F.col("opening_balance").alias("moved"))
    by_day = Window.partitionBy("account_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    held = (daily.unionByName(opening).groupBy("account_id", "day").agg(F.sum("moved").alias("moved"))
            .select("account_id", "day", F.sum("moved").over(so_far).alias("balance"),
                    F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last)).alias("until"))
            # All days of a run have seen equally many balances that weren't below zero.
            .withColumn("run", F.count_if(F.col("balance") >= 0).over(so_far)))
    runs = held.filter("balance < 0").groupBy("account_id", "run").agg(
        F.min("day").alias("start_date"), F.max("until").alias("end_date"), F.min("balance").cast(MONEY).alias("lowest_balance"))
    return (runs.join(accounts.select("account_id", "customer_id"), "account_id")
            .select("account_id", "customer_id", "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("long").alias("days"), "lowest_balance",
                    (F.col("end_date") == F.lit(last)).alias("ongoing")))


def overdraft_episodes(spark: SparkSession, root: str, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """The periods in which each account was overdrawn, with their length and depth: an early sign of stress."""
    return build_overdraft_episodes(Bank(spark, root), first, last)


# --- Broken reconciliations --------------------------------------------------------

def build_reconciliation_break_trace(bank: Bank, tolerance: float = TOLERANCE) -> DataFrame:
    """Accounts whose reported month-end balance ever differed from the calculated one, with the first break.

    Movements without a readable date can't enter a month end; where their sum makes up for the newest
    difference, they explain it. Month ends without a reported balance are skipped.
    """
    within = lambda amount: F.abs(amount) <= F.lit(tolerance).cast("decimal(18,4)")
    reported = (bank.balance_snapshots.filter("closing_balance IS NOT NULL")
                .select("account_id", F.col("snapshot_date").alias("month_end"), F.col("closing_balance").alias("reported")))
    compared = (build_period_end_balances(bank).join(reported, ["account_id", "month_end"])
                .withColumn("difference", (F.col("closing_balance") - F.col("reported")).cast(MONEY))
                .withColumn("broken", ~within(F.col("difference"))))
    traced = compared.groupBy("account_id").agg(
        F.min(F.when(F.col("broken"), F.struct("month_end", "difference"))).alias("first"),
        F.count_if("broken").alias("broken_months"), F.max(F.struct("month_end", "difference", "broken")).alias("last"))
    undated = (bank.posted_movements.filter("transaction_date IS NULL").groupBy("account_id")
               .agg(F.sum("amount").cast(MONEY).alias("undated")))
    moved = F.coalesce("undated", F.lit(0).cast(MONEY))
    return (traced.filter("broken_months > 0").join(undated, "account_id", "left")
            .select("account_id", F.col("first.month_end").alias("first_break"), F.col("first.difference").alias("first_difference"),
                    "broken_months", F.col("last.difference").alias("last_difference"), F.col("last.broken").alias("still_broken"),
                    moved.alias("undated_movement"),
                    (F.col("last.broken") & within(F.col("last.difference") + moved)).alias("explained_by_undated")))


def reconciliation_break_trace(spark: SparkSession, root: str) -> DataFrame:
    """The month in which each unreconciled balance first broke, and whether undated transactions explain it."""
    return build_reconciliation_break_trace(Bank(spark, root))


# Reference SQL (DuckDB dialect).
OVERDRAFT_EPISODES_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTE},
moved AS (
  SELECT account_id, transaction_date AS day, sum(amount) AS amount FROM clean_transactions
  WHERE is_reversed = 0 AND transaction_date IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT a.account_id, a.customer_id, CAST(g.d AS DATE) AS day,
         a.opening_balance + coalesce((SELECT sum(m.amount) FROM moved m WHERE m.account_id = a.account_id
                                       AND m.day < greatest(DATE '2024-07-01', a.open_date)), 0) AS base
  FROM accounts a, unnest(generate_series(greatest(DATE '2024-07-01', a.open_date), DATE '2026-06-30', INTERVAL 1 DAY)) AS g(d)
),
balances AS (
  SELECT d.account_id, d.customer_id, d.day,
         d.base + sum(coalesce(m.amount, 0)) OVER (PARTITION BY d.account_id ORDER BY d.day) AS balance
  FROM days d LEFT JOIN moved m ON m.account_id = d.account_id AND m.day = d.day
),
below AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS island FROM balances WHERE balance < 0
)
SELECT account_id, customer_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days,
       CAST(min(balance) AS DECIMAL(18,2)) AS lowest_balance, max(day) = DATE '2026-06-30' AS ongoing
FROM below GROUP BY account_id, customer_id, island
"""

RECONCILIATION_BREAK_TRACE_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTE},
reported AS (
  SELECT account_id, snapshot_date, closing_balance FROM balance_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY ingest_seq DESC) = 1
),
compared AS (
  SELECT r.account_id, r.snapshot_date AS month_end, a.opening_balance - r.closing_balance
         + coalesce((SELECT sum(t.amount) FROM clean_transactions t WHERE t.account_id = r.account_id AND t.is_reversed = 0
                     AND t.transaction_date <= r.snapshot_date), 0) AS difference
  FROM reported r JOIN accounts a ON a.account_id = r.account_id
  WHERE r.closing_balance IS NOT NULL AND r.snapshot_date = last_day(r.snapshot_date)
    AND r.snapshot_date BETWEEN greatest(DATE '2024-07-01', a.open_date) AND DATE '2026-06-30'
),
undated AS (
  SELECT account_id, sum(amount) AS moved FROM clean_transactions WHERE is_reversed = 0 AND transaction_date IS NULL GROUP BY account_id
),
traced AS (
  SELECT account_id, min(month_end) FILTER (WHERE abs(difference) > 0.01) AS first_break,
         arg_min(difference, month_end) FILTER (WHERE abs(difference) > 0.01) AS first_difference,
         count(*) FILTER (WHERE abs(difference) > 0.01) AS broken_months, arg_max(difference, month_end) AS last_difference
  FROM compared GROUP BY account_id
)
SELECT t.*, abs(last_difference) > 0.01 AS still_broken, coalesce(u.moved, 0) AS undated_movement,
       abs(last_difference) > 0.01 AND abs(last_difference + coalesce(u.moved, 0)) <= 0.01 AS explained_by_undated
FROM traced t LEFT JOIN undated u ON u.account_id = t.account_id
WHERE broken_months > 0
"""
