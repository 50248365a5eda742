"""Star schema: calendar, customer, account and risk-band dimensions, transaction and
balance facts, and the enriched transaction join that the cash-flow reports read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_key, year_month
from ledgerline.functions.risk import BAND_CUTOFFS, BANDS
from ledgerline.operators.keys import with_surrogate_key
from ledgerline.plans.bank import Bank
from ledgerline.plans.silver import CLEAN_TRANSACTIONS_CTE
from ledgerline.schemas import SCORE

CALENDAR_START = dt.date(2024, 7, 1)
CALENDAR_END = dt.date(2026, 7, 1)


def build_date_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                         end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in ``[start, end)`` with its yyyyMMdd key and calendar parts."""
    days = (end - start).days
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(0, max(days, 0)).select(d.alias("date"))
            .select(date_key("date").alias("date_key"), "date",
                    F.year("date").cast("int").alias("calendar_year"),
                    F.month("date").cast("int").alias("month_number"),
                    F.date_format("date", "MMMM").alias("month_name"),
                    year_month("date").alias("year_month"),
                    F.quarter("date").cast("int").alias("quarter_number")))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar over the business span (2024-07-01 to 2026-06-30)."""
    return build_date_dimension(spark)


def build_dim_customer(bank: Bank) -> DataFrame:
    """Valid customers, one row per ID, keyed 1..N in binary ID order; no birth year."""
    rows = bank.customers.select("customer_id", "full_name", "region", "segment", "annual_income",
                                 "tenure_months", "vulnerability_flag", "data_classification")
    return with_surrogate_key(rows, ["customer_id"], "customer_key") \
        .select("customer_key", *rows.columns)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with a dense, repeatable surrogate key."""
    return build_dim_customer(Bank(spark, root))


def customer_keys(bank: Bank) -> DataFrame:
    """Each valid customer ID with its key in the customer dimension, without numbering whole rows."""
    return with_surrogate_key(bank.customer_ids, ["customer_id"], "customer_key")


def account_keys(bank: Bank) -> DataFrame:
    """Each account ID with its key in the account dimension, without numbering whole rows."""
    return with_surrogate_key(bank.raw.accounts.select("account_id"), ["account_id"], "account_key")


def build_dim_account(bank: Bank, customers: DataFrame | None = None) -> DataFrame:
    """Accounts keyed 1..N by ID, with the owning customer's key (NULL for orphans)."""
    customers = customers if customers is not None else customer_keys(bank)
    accounts = bank.raw.accounts
    keyed = with_surrogate_key(accounts, ["account_id"], "account_key")
    return (keyed.join(customers.select("customer_id", "customer_key"), "customer_id", "left")
            .select("account_key", "account_id", "customer_key", "account_type", "open_date",
                    F.col("status").alias("account_status"), "opening_balance"))


def dim_account(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension with a dense key and the customer's surrogate key."""
    return build_dim_account(Bank(spark, root))


def build_dim_risk_band(spark: SparkSession, cutoffs: tuple[float, ...] = BAND_CUTOFFS) -> DataFrame:
    """Band key, name, score range and sort order (Low 1 .. Critical 4)."""
    lows = (0.0,) + tuple(cutoffs)
    highs = tuple(round(c - 0.1, 1) for c in cutoffs) + (100.0,)
    rows = [(i + 1, BANDS[i], lows[i], highs[i], i + 1) for i in range(len(BANDS))]
    schema = "risk_band_key int, risk_band string, minimum_score double, maximum_score double, sort_order int"
    return (spark.createDataFrame(rows, schema)
            .select("risk_band_key", "risk_band", F.col("minimum_score").cast(SCORE).alias("minimum_score"),
                    F.col("maximum_score").cast(SCORE).alias("maximum_score"), "sort_order"))


def dim_risk_band(spark: SparkSession, root: str) -> DataFrame:
    return build_dim_risk_band(spark)


def build_fact_transaction(bank: Bank, accounts: DataFrame | None = None) -> DataFrame:
    """Clean, dated transactions of known accounts keyed 1..N by transaction ID."""
    accounts = accounts if accounts is not None else account_keys(bank)
    rows = (bank.silver_transactions.filter(F.col("transaction_date").isNotNull())
            .join(accounts.select("account_id", "account_key"), "account_id")
            .select("transaction_id", "account_key", date_key("transaction_date").alias("date_key"),
                    "amount", "balance_after", "category", "channel", "is_reversed"))
    return with_surrogate_key(rows, ["transaction_id"], "transaction_key") \
        .select("transaction_key", *rows.columns)


def fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Transaction fact at posted grain with account and date keys."""
    return build_fact_transaction(Bank(spark, root))


def build_fact_balance_snapshot(bank: Bank, accounts: DataFrame | None = None) -> DataFrame:
    """Last-delivered closing balance per (account, date) with keys; unknown accounts keep a NULL key."""
    accounts = accounts if accounts is not None else account_keys(bank)
    snaps = bank.balance_snapshots.select("account_id", "snapshot_date", "closing_balance")
    keyed = with_surrogate_key(snaps, ["account_id", "snapshot_date"], "balance_snapshot_key")
    return (keyed.join(accounts.select("account_id", "account_key"), "account_id", "left")
            .select("balance_snapshot_key", "account_id", "account_key",
                    date_key("snapshot_date").alias("snapshot_date_key"), "closing_balance"))


def fact_balance_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Balance snapshot fact: one closing balance per account and month end."""
    return build_fact_balance_snapshot(Bank(spark, root))


def build_transaction_star_join(bank: Bank) -> DataFrame:
    """Clean dated transactions with account, customer region and segment, and month.

    Inner joins throughout: a transaction whose account or customer is missing is
    left out; a repeated valid customer ID yields one row per match. Accounts meet their
    customers first, so the transactions are shuffled for one join only.
    """
    owners = (bank.raw.accounts.select("account_id", "customer_id")
              .join(bank.valid_customers.select("customer_id", "region", "segment"), "customer_id"))
    return (bank.silver_transactions.filter(F.col("transaction_date").isNotNull())
            .join(owners, "account_id")
            .select("transaction_id", "account_id", "customer_id", "region", "segment", "transaction_date",
                    year_month("transaction_date").alias("year_month"), "category", "amount", "is_reversed"))


def transaction_star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each clean transaction enriched with its account, customer region and segment, and month."""
    return build_transaction_star_join(Bank(spark, root))


# Reference SQL (DuckDB dialect).
VALID_CUSTOMER_ROWS_CTE = """
valid_customers AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
)"""

DIM_CUSTOMER_SQL = f"""
WITH {VALID_CUSTOMER_ROWS_CTE},
one AS (
  SELECT * FROM valid_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY full_name NULLS FIRST, birth_year NULLS FIRST,
      region NULLS FIRST, segment NULLS FIRST, annual_income NULLS FIRST, tenure_months NULLS FIRST,
      vulnerability_flag NULLS FIRST, data_classification NULLS FIRST) = 1
)
SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, full_name, region, segment,
       annual_income, tenure_months, vulnerability_flag, data_classification
FROM one
"""

DIM_ACCOUNT_SQL = f"""
WITH {VALID_CUSTOMER_ROWS_CTE},
keys AS (SELECT customer_id, dense_rank() OVER (ORDER BY customer_id) AS customer_key
         FROM (SELECT DISTINCT customer_id FROM valid_customers))
SELECT row_number() OVER (ORDER BY a.account_id) AS account_key, a.account_id, k.customer_key, a.account_type,
       a.open_date, a.status AS account_status, a.opening_balance
FROM accounts a LEFT JOIN keys k ON k.customer_id = a.customer_id
"""

FACT_TRANSACTION_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTE},
akeys AS (SELECT account_id, row_number() OVER (ORDER BY account_id) AS account_key FROM accounts),
rows AS (
  SELECT t.transaction_id, k.account_key, CAST(strftime(t.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
         t.amount, t.balance_after, t.category, t.channel, t.is_reversed
  FROM clean_transactions t JOIN akeys k ON k.account_id = t.account_id
  WHERE t.transaction_date IS NOT NULL
)
SELECT row_number() OVER (ORDER BY transaction_id) AS transaction_key, * FROM rows
"""

FACT_BALANCE_SNAPSHOT_SQL = """
WITH snaps AS (
  SELECT account_id, snapshot_date, closing_balance FROM balance_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY ingest_seq DESC) = 1
),
akeys AS (SELECT account_id, row_number() OVER (ORDER BY account_id) AS account_key FROM accounts)
SELECT row_number() OVER (ORDER BY s.account_id, s.snapshot_date) AS balance_snapshot_key, s.account_id,
       k.account_key, CAST(strftime(s.snapshot_date, '%Y%m%d') AS INTEGER) AS snapshot_date_key, s.closing_balance
FROM snaps s LEFT JOIN akeys k ON k.account_id = s.account_id
"""

STAR_JOIN_CTE = f"""{CLEAN_TRANSACTIONS_CTE}, {VALID_CUSTOMER_ROWS_CTE},
star AS (
  SELECT t.transaction_id, t.account_id, c.customer_id, c.region, c.segment, t.transaction_date,
         strftime(t.transaction_date, '%Y-%m') AS year_month, t.category, t.amount, t.is_reversed
  FROM clean_transactions t
  JOIN accounts a ON a.account_id = t.account_id
  JOIN valid_customers c ON c.customer_id = a.customer_id
  WHERE t.transaction_date IS NOT NULL
)"""

TRANSACTION_STAR_JOIN_SQL = f"""
WITH {STAR_JOIN_CTE}
SELECT * FROM star
"""
