"""Ledger jobs: net movement, latest reported balances, the balance reconciliation
control, recomputed running balances and month-end balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import parse_month
from ledgerline.operators.cleaning import keep_by_order
from ledgerline.operators.prefix import running_sum
from ledgerline.plans.bank import Bank
from ledgerline.plans.silver import CLEAN_TRANSACTIONS_CTE
from ledgerline.schemas import MONEY

TOLERANCE = 0.01


def build_net_movement(bank: Bank, include_reversed: bool = False) -> DataFrame:
    """Sum of clean amounts per account (posted only by default), 0.00 without any.

    Amounts are summed per account before meeting the account table, so an
    account holding a large share of all rows is combined map-side.
    """
    moves = bank.movements if include_reversed else bank.posted_movements
    sums = moves.groupBy("account_id").agg(F.sum("amount").alias("_sum"))
    return (bank.raw.accounts.select("account_id", "opening_balance")
            .join(sums, "account_id", "left")
            .select("account_id", "opening_balance",
                    F.coalesce(F.col("_sum"), F.lit(0)).cast(MONEY).alias("net_movement")))


def net_movement(spark: SparkSession, root: str) -> DataFrame:
    """Net posted movement per account: sum of unreversed deduplicated amounts, 0.00 for none."""
    return build_net_movement(Bank(spark, root)).select("account_id", "net_movement")


def build_latest_balance(bank: Bank) -> DataFrame:
    """Newest snapshot per account; on a repeated date the last delivery wins."""
    snaps = bank.raw.balance_snapshots
    return keep_by_order(snaps, ["account_id"], ["snapshot_date", "ingest_seq"], "max") \
        .select("account_id", "snapshot_date", "closing_balance", "ingest_seq")


def latest_balance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest reported closing balance per account (NULL balances are kept as delivered)."""
    return build_latest_balance(Bank(spark, root))


def build_reconciliation(bank: Bank, tolerance: float = TOLERANCE, include_reversed: bool = False,
                         keep_missing: bool = False) -> DataFrame:
    """opening + net movement against the latest reported closing balance.

    ``PASS`` when the exact decimal difference is within ``tolerance``, ``FAIL``
    otherwise or when the reported balance is NULL. Accounts without a snapshot are
    left out, or reported as ``NO_SNAPSHOT`` with ``keep_missing``.
    """
    movement = build_net_movement(bank, include_reversed)
    latest = build_latest_balance(bank).select("account_id", F.lit(True).alias("_has_snapshot"),
                                               F.col("closing_balance").alias("reported_closing_balance"))
    joined = movement.join(latest, "account_id", "left" if keep_missing else "inner")
    calculated = (F.col("opening_balance") + F.col("net_movement")).cast(MONEY)
    difference = (calculated - F.col("reported_closing_balance")).cast(MONEY)
    status = (F.when(F.col("_has_snapshot").isNull(), F.lit("NO_SNAPSHOT"))
              .when(F.abs(difference) <= F.lit(tolerance).cast("decimal(18,4)"), F.lit("PASS"))
              .otherwise(F.lit("FAIL")))
    return joined.select("account_id", "opening_balance", "net_movement", "reported_closing_balance",
                         calculated.alias("calculated_closing_balance"), difference.alias("difference"),
                         status.alias("status"))


def balance_reconciliation(spark: SparkSession, root: str, tolerance: float = TOLERANCE,
                           include_reversed: bool = False, keep_missing: bool = False) -> DataFrame:
    """Financial control: opening balance plus net posted movement equals the latest reported balance."""
    return build_reconciliation(Bank(spark, root), tolerance, include_reversed, keep_missing)


def reconciliation_failures(recon: DataFrame) -> DataFrame:
    return recon.agg(F.count_if(F.col("status") == "FAIL").cast("long").alias("reconciliation_failures"))


def model_status(spark: SparkSession, root: str) -> DataFrame:
    """Report card: failed reconciliations and PASS when there are none, otherwise REVIEW."""
    failures = reconciliation_failures(build_reconciliation(Bank(spark, root)))
    return failures.withColumn("model_status", F.when(F.col("reconciliation_failures") == 0, F.lit("PASS"))
                               .otherwise(F.lit("REVIEW")))


def build_running_balance(bank: Bank) -> DataFrame:
    """Balance after each posted, dated transaction, in (date, ID) order per account.

    A distributed running sum (see :func:`ledgerline.operators.prefix.running_sum`)
    started from each account's opening balance: an account holding a third of all
    rows, even on a single day, is spread over many tasks.
    """
    rows = bank.dated_posted_movements.select("transaction_id", "account_id", "transaction_date", "amount")
    summed = running_sum(rows, ["account_id"], ["transaction_date", "transaction_id"], "amount", "balance_after",
                         start=bank.raw.accounts, start_value="opening_balance")
    return summed.select("transaction_id", "account_id", "transaction_date", "amount",
                         F.col("balance_after").cast(MONEY).alias("balance_after"))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed balance after each posted transaction, from the account's opening balance."""
    return build_running_balance(Bank(spark, root))


def month_ends(first_month: str, last_month: str) -> tuple[dt.date, dt.date]:
    fy, fm = parse_month(first_month)
    ly, lm = parse_month(last_month)
    return dt.date(fy, fm, 1), dt.date(ly, lm, 1)


def build_period_end_balances(bank: Bank, first_month: str = "2024-07", last_month: str = "2026-06") -> DataFrame:
    """Closing balance of every account at every month end, idle months carried.

    Movements are summed per (account, month); months before an account's first
    reported month are folded into that first month, so the cumulative sum over at
    most one row per account and month reproduces every earlier movement.
    """
    first, last = month_ends(first_month, last_month)
    accounts = bank.raw.accounts.select(
        "account_id", "opening_balance",
        F.greatest(F.lit(first), F.trunc("open_date", "month")).alias("_start"))
    spine = accounts.filter(F.col("_start") <= F.lit(last)).select(
        "account_id", "opening_balance", "_start",
        F.explode(F.sequence(F.col("_start"), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    moves = (bank.dated_posted_movements
             .filter(F.col("transaction_date") <= F.last_day(F.lit(last)))
             .groupBy("account_id", F.trunc("transaction_date", "month").alias("_tx_month"))
             .agg(F.sum("amount").alias("_sum"))
             .join(accounts.select("account_id", "_start"), "account_id")
             .groupBy("account_id", F.greatest("_tx_month", "_start").alias("_month"))
             .agg(F.sum("_sum").alias("_sum")))
    upto = Window.partitionBy("account_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(moves, ["account_id", "_month"], "left")
            .select("account_id", F.last_day("_month").alias("month_end"),
                    (F.col("opening_balance") + F.coalesce(F.sum("_sum").over(upto), F.lit(0)))
                    .cast(MONEY).alias("closing_balance")))


def period_end_balances(spark: SparkSession, root: str, first_month: str = "2024-07",
                        last_month: str = "2026-06") -> DataFrame:
    """Month-end closing balance for every account and month, carried through idle months."""
    return build_period_end_balances(Bank(spark, root), first_month, last_month)


# Reference SQL (DuckDB dialect).
POSTED_CTE = f"""{CLEAN_TRANSACTIONS_CTE},
posted AS (SELECT account_id, sum(amount) AS moved FROM clean_transactions WHERE is_reversed = 0 GROUP BY account_id)"""

NET_MOVEMENT_SQL = f"""
WITH {POSTED_CTE}
SELECT account_id, CAST(coalesce(moved, 0) AS DECIMAL(18,2)) AS net_movement FROM accounts LEFT JOIN posted USING (account_id)
"""

LATEST_BALANCE_SNAPSHOT_SQL = """
SELECT DISTINCT ON (account_id) account_id, snapshot_date, closing_balance, ingest_seq FROM balance_snapshots
ORDER BY account_id, snapshot_date DESC, ingest_seq DESC
"""

RECONCILIATION_CTE = f"""{POSTED_CTE},
reported AS (
  SELECT account_id, last(closing_balance ORDER BY snapshot_date, ingest_seq) AS reported_closing_balance
  FROM balance_snapshots GROUP BY account_id
),
expected AS (
  SELECT account_id, opening_balance, coalesce(moved, 0)::DECIMAL(18,2) AS net_movement, reported_closing_balance,
         (opening_balance + coalesce(moved, 0))::DECIMAL(18,2) AS calculated_closing_balance
  FROM reported JOIN accounts USING (account_id) LEFT JOIN posted USING (account_id)
),
reconciliation AS (
  SELECT *, (calculated_closing_balance - reported_closing_balance)::DECIMAL(18,2) AS difference,
         if(calculated_closing_balance - reported_closing_balance BETWEEN -0.01 AND 0.01, 'PASS', 'FAIL') AS status
  FROM expected
)"""

BALANCE_RECONCILIATION_SQL = f"""
WITH {RECONCILIATION_CTE}
SELECT * FROM reconciliation
"""

MODEL_STATUS_SQL = f"""
WITH {RECONCILIATION_CTE}
SELECT count(*) FILTER (WHERE status = 'FAIL') AS reconciliation_failures,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') = 0 THEN 'PASS' ELSE 'REVIEW' END AS model_status
FROM reconciliation
"""

RUNNING_BALANCE_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTE}
SELECT t.transaction_id, t.account_id, t.transaction_date, t.amount,
       CAST(a.opening_balance + sum(t.amount) OVER (PARTITION BY t.account_id
            ORDER BY t.transaction_date, t.transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(18,2)) AS balance_after
FROM clean_transactions t JOIN accounts a ON a.account_id = t.account_id
WHERE t.is_reversed = 0 AND t.transaction_date IS NOT NULL
"""

PERIOD_END_BALANCES_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTE},
spine AS (
  SELECT a.account_id, a.opening_balance, last_day(m) AS month_end
  FROM accounts a,
       unnest(generate_series(greatest(DATE '2024-07-01', date_trunc('month', a.open_date)::DATE),
                              DATE '2026-06-01', INTERVAL 1 MONTH)) AS g(m)
)
SELECT s.account_id, CAST(s.month_end AS DATE) AS month_end,
       CAST(s.opening_balance + coalesce((SELECT sum(t.amount) FROM clean_transactions t
             WHERE t.account_id = s.account_id AND t.is_reversed = 0 AND t.transaction_date IS NOT NULL
               AND t.transaction_date <= s.month_end), 0) AS DECIMAL(18,2)) AS closing_balance
FROM spine s
"""
