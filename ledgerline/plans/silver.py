"""Silver cleaning jobs: valid customers, deduplicated and standardised transactions,
duplicate listing and schema enforcement with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import impute_blank, is_blank, parse_iso_date
from ledgerline.operators.cleaning import duplicate_keys as list_duplicate_keys
from ledgerline.operators.cleaning import first_arrival, reject_blank_keys
from ledgerline.plans.bank import Bank
from ledgerline.session import output_dir
from ledgerline.sources import runs
from ledgerline.sources.raw import RawTables

CLEAN_TRANSACTION_COLUMNS = ["transaction_id", "account_id", "transaction_date", "transaction_type", "category",
                             "amount", "channel", "is_reversed", "ingest_seq"]


def valid_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with a usable key: not NULL and not only spaces. IDs stay untrimmed."""
    return reject_blank_keys(RawTables(spark, root).customers, "customer_id")


def transaction_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First-arrived row per transaction ID and how many later or copied rows were removed."""
    tx = RawTables(spark, root).transactions.select("transaction_id", "amount", "ingest_seq")
    return (first_arrival(tx, count_name="_rows")
            .select("transaction_id", "amount", "ingest_seq",
                    (F.col("_rows") - 1).cast("long").alias("copies_removed")))


def category_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its category trimmed and blanks replaced by ``Unclassified``."""
    tx = RawTables(spark, root).transactions
    return tx.select("ingest_seq", "transaction_id", impute_blank("category").alias("category"),
                     is_blank("category").alias("imputed"))


def transaction_date_standardisation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its date text parsed as ``yyyy-MM-dd`` (NULL when not a real day)."""
    tx = RawTables(spark, root).transactions
    return tx.select("ingest_seq", F.col("transaction_date").alias("raw_date"),
                     parse_iso_date("transaction_date").alias("transaction_date"))


def build_clean_transactions(bank: Bank) -> DataFrame:
    return bank.silver_transactions.select(*CLEAN_TRANSACTION_COLUMNS)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The Silver transaction table: one first-arrived row per ID, typed date, imputed category."""
    return build_clean_transactions(Bank(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transaction IDs occurring in more than one raw row, with their row counts."""
    tx = RawTables(spark, root).transactions.select("transaction_id")
    return list_duplicate_keys(tx, ["transaction_id"]).withColumn("duplicate_count", F.col("duplicate_count").cast("long"))


# Reason codes of the transaction schema, in the order they are reported.
REJECT_REASONS = ("blank_transaction_id", "blank_account_id", "bad_date", "null_amount", "bad_type",
                  "bad_reversed_flag")


def rejection_reasons() -> F.Column:
    """Array of every failed rule's code, in the order of ``REJECT_REASONS``."""
    checks = [
        is_blank("transaction_id"),
        is_blank("account_id"),
        parse_iso_date("transaction_date").isNull(),
        F.col("amount").isNull(),
        ~F.coalesce(F.col("transaction_type").isin("Credit", "Debit"), F.lit(False)),
        ~F.coalesce(F.col("is_reversed").isin(0, 1), F.lit(False)),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(code)) for c, code in zip(checks, REJECT_REASONS)]))


def enforce_schema(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into typed valid rows and rejected rows with reasons."""
    tagged = tx.withColumn("reasons", rejection_reasons())
    valid = (tagged.filter(F.size("reasons") == 0).drop("reasons")
             .withColumn("transaction_date", parse_iso_date("transaction_date")))
    rejected = tagged.filter(F.size("reasons") > 0)
    return valid, rejected


def schema_enforcement(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write valid rows to Silver and the others to quarantine; return the rejected rows with their reasons.

    Each call writes a new run folder under ``out_dir`` (by default in the shared output
    folder): typed valid rows in ``silver``, rejected rows with all raw columns and every reason
    in ``quarantine``, copies each kept. The run is published only if both together hold as many
    rows as the extract.
    """
    out_dir = out_dir or f"{output_dir(spark)}/schema_enforcement"
    run_id = runs.new_run_id()
    folder = runs.run_dir(out_dir, run_id)
    read, counts = Observation(), {}
    tx = RawTables(spark, root).transactions.observe(read, F.count(F.lit(1)).alias("rows"))
    written = {}
    for name, rows in zip(("silver", "quarantine"), enforce_schema(tx)):
        kept = Observation()
        rows.observe(kept, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{folder}/{name}")
        counts[name] = kept.get["rows"]
        written[name] = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
    if sum(counts.values()) != read.get["rows"]:
        raise RuntimeError(f"schema enforcement lost or repeated rows: {counts}")
    runs.publish(spark, out_dir, run_id)
    return written["quarantine"].select("ingest_seq", "transaction_id", "reasons")


# Reference SQL (DuckDB dialect, raw tables registered under their names).
VALID_CUSTOMERS_SQL = """
SELECT * FROM customers WHERE customer_id IS NOT NULL AND trim(customer_id, ' ') <> ''
"""

TRANSACTION_DEDUP_SQL = """
SELECT transaction_id, arg_min(amount, ingest_seq) AS amount, min(ingest_seq) AS ingest_seq,
       count(*) - 1 AS copies_removed
FROM account_transactions GROUP BY transaction_id
"""

CATEGORY_IMPUTATION_SQL = """
SELECT ingest_seq, transaction_id,
       coalesce(nullif(trim(category, ' '), ''), 'Unclassified') AS category,
       nullif(trim(category, ' '), '') IS NULL AS imputed
FROM account_transactions
"""

ISO_DATE_SQL = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE) END"""

TRANSACTION_DATE_STANDARDISATION_SQL = f"""
SELECT ingest_seq, transaction_date AS raw_date, {ISO_DATE_SQL.format(c='transaction_date')} AS transaction_date
FROM account_transactions
"""

CLEAN_TRANSACTIONS_CTE = f"""
first_rows AS (
  SELECT * FROM account_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1
),
clean_transactions AS (
  SELECT transaction_id, account_id, {ISO_DATE_SQL.format(c='transaction_date')} AS transaction_date,
         transaction_type, coalesce(nullif(trim(category, ' '), ''), 'Unclassified') AS category,
         amount, balance_after, channel, is_reversed, ingest_seq
  FROM first_rows
)"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTE}
SELECT transaction_id, account_id, transaction_date, transaction_type, category, amount, channel,
       is_reversed, ingest_seq
FROM clean_transactions
"""

DUPLICATE_KEYS_SQL = """
SELECT transaction_id, count(*) AS duplicate_count FROM account_transactions
GROUP BY transaction_id HAVING count(*) > 1
"""

SCHEMA_ENFORCEMENT_SQL = f"""
WITH tagged AS (
  SELECT ingest_seq, transaction_id, list_filter([
    CASE WHEN transaction_id IS NULL OR trim(transaction_id, ' ') = '' THEN 'blank_transaction_id' END,
    CASE WHEN account_id IS NULL OR trim(account_id, ' ') = '' THEN 'blank_account_id' END,
    CASE WHEN {ISO_DATE_SQL.format(c='transaction_date')} IS NULL THEN 'bad_date' END,
    CASE WHEN amount IS NULL THEN 'null_amount' END,
    CASE WHEN coalesce(transaction_type IN ('Credit', 'Debit'), false) THEN NULL ELSE 'bad_type' END,
    CASE WHEN coalesce(is_reversed IN (0, 1), false) THEN NULL ELSE 'bad_reversed_flag' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM account_transactions
)
SELECT ingest_seq, transaction_id, reasons FROM tagged WHERE len(reasons) > 0
"""
