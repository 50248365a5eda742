"""Data-quality jobs: orphan and referential checks, declared-constraint breaches,
planted-defect proofs, the run report and the warehouse deployment gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_blank
from ledgerline.operators.cleaning import (clean_transactions, first_arrival, impute_category, reject_blank_keys,
                                           standardise_date)
from ledgerline.operators.lineage import materialize
from ledgerline.operators.quality import (Rule, count_violations, inject_defects, max_length_rule, not_null_rule,
                                          orphan_count, orphans)
from ledgerline.operators.rows import side_by_side
from ledgerline.plans.bank import SILVER_COLUMNS, Bank
from ledgerline.plans.ledger import RECONCILIATION_CTE, build_reconciliation
from ledgerline.plans.risk import PROFILE_CTE, build_customer_risk_profile
from ledgerline.plans.silver import CLEAN_TRANSACTIONS_CTE
from ledgerline.plans.star import VALID_CUSTOMER_ROWS_CTE
from ledgerline.session import output_dir
from ledgerline.sources import runs
from ledgerline.sources.files import write_json_report


def build_orphan_accounts(bank: Bank) -> DataFrame:
    """Accounts whose customer ID equals no valid customer ID exactly."""
    return orphans(bank.raw.accounts.select("account_id", "customer_id"), bank.customer_ids,
                   "customer_id", "customer_id").select("account_id", "customer_id")


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose owning customer is not among the valid customers."""
    return build_orphan_accounts(Bank(spark, root))


# (child table, child column, parent table, parent column) for every foreign key
# between the raw extracts.
FOREIGN_KEYS = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("loans", "customer_id", "customers", "customer_id"),
    ("loan_snapshots", "customer_id", "customers", "customer_id"),
    ("loan_snapshots", "loan_id", "loans", "loan_id"),
    ("account_transactions", "account_id", "accounts", "account_id"),
    ("balance_snapshots", "account_id", "accounts", "account_id"),
)


def build_referential_integrity(bank: Bank) -> DataFrame:
    """Orphan rows per foreign key; customers count as parents only with a valid ID."""
    parents = {"customers": bank.customer_ids, "loans": bank.raw.loans, "accounts": bank.raw.accounts}
    parts = []
    for child, child_col, parent, parent_col in FOREIGN_KEYS:
        counts = orphan_count(bank.raw.table(child).select(child_col), parents[parent].select(parent_col),
                              child_col, parent_col)
        parts.append(counts.select(F.lit(f"{child}.{child_col}").alias("child"),
                                   F.lit(f"{parent}.{parent_col}").alias("parent"), "child_rows", "orphan_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Orphan row counts for each foreign key between the raw extracts."""
    return build_referential_integrity(Bank(spark, root))


# Declared limits of the customer dimension: column -> maximum characters.
CUSTOMER_LENGTH_LIMITS = (("customer_id", 20), ("full_name", 100), ("region", 30), ("segment", 30),
                          ("data_classification", 20))
CUSTOMER_REQUIRED = ("full_name", "region", "segment", "annual_income", "tenure_months", "vulnerability_flag",
                     "data_classification")
CLASSIFICATION = "SYNTHETIC"


def build_constraint_violations(bank: Bank) -> DataFrame:
    """Breaches of the customer dimension's constraints among valid customers, one row per rule."""
    rows = bank.valid_customers
    rules = [not_null_rule(c) for c in CUSTOMER_REQUIRED]
    rules += [max_length_rule(c, n) for c, n in CUSTOMER_LENGTH_LIMITS]
    rules.append(Rule("check_data_classification",
                      F.col("data_classification").isNotNull() & (F.col("data_classification") != CLASSIFICATION)))
    per_rule = count_violations(rows, rules)
    unique = rows.agg((F.count(F.lit(1)) - F.count_distinct("customer_id")).cast("long").alias("violations")) \
        .select(F.lit("unique_customer_id").alias("rule"), "violations")
    return per_rule.unionByName(unique)


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Counts of declared-constraint breaches among valid customers."""
    return build_constraint_violations(Bank(spark, root))


DUPLICATE_SEQ_SHIFT = 10 ** 15


def plant_defects(clean_tx: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copies of the clean tables with known defects planted by rule.

    A copy of each transaction whose ID ends in '7' (ingest_seq raised by 10^15),
    an empty category on each transaction whose ID ends in '3', and a blank-key
    copy of each customer whose ID ends in '5'.
    """
    tid = F.col("transaction_id")
    bad_tx = inject_defects(clean_tx, duplicate=tid.endswith("7"), seq="ingest_seq", seq_shift=DUPLICATE_SEQ_SHIFT,
                            blank=("category", tid.endswith("3")))
    bad_customers = inject_defects(customers, blank_key=("customer_id", F.col("customer_id").endswith("5")))
    return bad_tx, bad_customers


def _cleaning_effect(tx: DataFrame, customers: DataFrame) -> DataFrame:
    """What each cleaning operator does to the tables: rows it drops, or categories it fills in."""
    def size(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    filled = impute_category(first_arrival(tx.withColumn("_raw", F.col("category"))))
    cleaned = filled.agg(F.count(F.lit(1)).alias("_kept"),
                         F.count_if(is_blank("_raw") & ~is_blank("category")).alias("blank_category"))
    both = side_by_side(size(tx, "_tx"), cleaned, size(customers, "_customers"),
                        size(reject_blank_keys(customers, "customer_id"), "_valid"))
    return both.select((F.col("_tx") - F.col("_kept")).alias("duplicate"), "blank_category",
                       (F.col("_customers") - F.col("_valid")).alias("blank_key"))


def build_defect_injection_check(bank: Bank) -> DataFrame:
    """Plant defects into the clean tables, rerun the cleaning, and compare counts."""
    clean_tx = materialize(bank.silver_transactions.select("transaction_id", "ingest_seq", "category"), "clean_tx")
    customers = materialize(bank.valid_customers, "valid_customers")
    bad_tx, bad_customers = plant_defects(clean_tx, customers)
    planted = side_by_side(clean_tx.agg(F.count_if(F.col("transaction_id").endswith("7")).alias("p_dup"),
                                        F.count_if(F.col("transaction_id").endswith("3")).alias("p_cat")),
                           customers.agg(F.count_if(F.col("customer_id").endswith("5")).alias("p_key")))
    before = _cleaning_effect(clean_tx, customers).select(*[F.col(c).alias(f"b_{c}") for c in
                                                            ("duplicate", "blank_category", "blank_key")])
    after = _cleaning_effect(bad_tx, bad_customers)
    both = side_by_side(planted, before, after)
    rows = both.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("defect"), F.col(p).cast("long").alias("planted"),
                 (F.col(name) - F.col(f"b_{name}")).cast("long").alias("detected"))
        for name, p in (("duplicate", "p_dup"), ("blank_category", "p_cat"), ("blank_key", "p_key"))
    ])).alias("r")).select("r.*")
    return rows.withColumn("passed", F.col("planted") == F.col("detected"))


def defect_injection_check(spark: SparkSession, root: str) -> DataFrame:
    """Proof that each cleaning control removes exactly the defects planted into clean copies."""
    return build_defect_injection_check(Bank(spark, root))


def build_data_quality_report(bank: Bank, seed: int = 0, run_time: dt.datetime | None = None,
                              reconciliation: DataFrame | None = None, profile: DataFrame | None = None,
                              imputed: int | None = None) -> DataFrame:
    """One-row report of measured quality counters; the run stamp and seed come from the caller.

    The raw feed is deduplicated once and written to the shared folder; all counters are derived
    from that one copy. A pipeline that has already written its clean transactions passes a ``bank``
    that reads them, its reconciliation and risk profile, and the number of categories ``imputed``.
    """
    stamp = F.lit(run_time) if run_time is not None else F.date_trunc("second", F.current_timestamp())
    customers = bank.raw.customers.agg(
        F.count(F.lit(1)).cast("long").alias("raw_customer_rows"),
        F.count_if(~is_blank("customer_id")).cast("long").alias("valid_customers"))
    if imputed is None:
        first = materialize(first_arrival(bank.raw.transactions.select(*SILVER_COLUMNS)), "first_rows")
        missing = F.count_if(is_blank("category"))
        cleaned = bank.with_clean(impute_category(standardise_date(first)))
    else:
        first, missing, cleaned = bank.silver_transactions, F.lit(imputed), bank
    tx = side_by_side(bank.raw.transactions.agg(F.count(F.lit(1)).alias("raw_transaction_rows")),
                      first.agg(F.count(F.lit(1)).alias("clean_transaction_rows"),
                                missing.cast("long").alias("missing_categories_imputed")))
    reconciliation = reconciliation if reconciliation is not None else build_reconciliation(cleaned)
    profile = profile if profile is not None else build_customer_risk_profile(cleaned)
    failures = reconciliation.agg(F.count_if(F.col("status") == "FAIL").cast("long").alias("reconciliation_failures"))
    top = profile.agg(F.count_if(F.col("top_5pct_flag") == 1).cast("long").alias("top_5pct_customers"))
    both = side_by_side(customers, tx, failures, top)
    return both.select(
        stamp.cast("timestamp").alias("run_timestamp_utc"), F.lit(seed).cast("long").alias("seed"),
        "raw_customer_rows", "valid_customers", "raw_transaction_rows", "clean_transaction_rows",
        (F.col("raw_transaction_rows") - F.col("clean_transaction_rows")).alias("duplicate_transactions_removed"),
        "missing_categories_imputed", "reconciliation_failures", "top_5pct_customers")


def data_quality_report(spark: SparkSession, root: str, seed: int = 0, run_time: dt.datetime | None = None,
                        path: str | None = None) -> DataFrame:
    """Measure the quality counters, write them to the new folder ``path`` as one JSON object, and return them.

    By default the report gets a folder of its own in the shared output folder.
    """
    path = path or f"{output_dir(spark)}/data_quality_report/{runs.new_run_id()}"
    report = build_data_quality_report(Bank(spark, root), seed, run_time)
    write_json_report(report, path)
    return spark.read.schema(report.schema).json(path)


def build_warehouse_validation_checks(bank: Bank) -> DataFrame:
    """Deployment gate: duplicate fact IDs, orphan accounts and failed reconciliations, each expected 0."""
    # The movement view is the same deduplicated frame the reconciliation reads, so
    # the raw feed is shuffled once for both checks.
    facts = (bank.movements.filter(F.col("transaction_date").isNotNull())
             .select("transaction_id", "account_id")
             .join(bank.raw.accounts.select("account_id"), "account_id", "left_semi"))
    dups = facts.groupBy("transaction_id").count().filter(F.col("count") > 1) \
        .agg(F.count(F.lit(1)).cast("long").alias("v")).select(F.lit("duplicate_transaction_ids").alias("check_name"), "v")
    orphan = build_orphan_accounts(bank).agg(F.count(F.lit(1)).cast("long").alias("v")) \
        .select(F.lit("orphan_accounts").alias("check_name"), "v")
    failed = build_reconciliation(bank).agg(F.count_if(F.col("status") == "FAIL").cast("long").alias("v")) \
        .select(F.lit("failed_reconciliations").alias("check_name"), "v")
    return dups.unionByName(orphan).unionByName(failed) \
        .select("check_name", F.col("v").alias("value"), (F.col("v") == 0).alias("passed"))


def warehouse_validation_checks(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse deployment gate with three checks expected to be zero."""
    return build_warehouse_validation_checks(Bank(spark, root))


LATE_AFTER_DAYS = 15


def build_late_arrival_report(bank: Bank, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Timeliness of the transaction feed per transaction month and channel.

    Over first-arrived transactions with a readable date: how many arrived, how
    many arrived ``late_after_days`` or more days after their transaction date,
    that share, and the mean and longest delay in days. Late rows move balances
    that were already reported, so this sizes restatement risk.
    """
    rows = clean_transactions(bank.raw.transactions, ["transaction_id", "transaction_date", "channel",
                                                      "received_at", "ingest_seq"])
    delay = F.datediff(F.to_date("received_at"), F.col("transaction_date"))
    dated = rows.filter(F.col("transaction_date").isNotNull()).withColumn("_delay", delay)
    return (dated.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month"), "channel")
            .agg(F.count(F.lit(1)).cast("long").alias("transactions"),
                 F.count_if(F.col("_delay") >= late_after_days).cast("long").alias("late_transactions"),
                 F.avg(F.col("_delay").cast("double")).alias("average_delay_days"),
                 F.max("_delay").cast("int").alias("max_delay_days"))
            .withColumn("late_share", F.col("late_transactions") / F.col("transactions"))
            .select("year_month", "channel", "transactions", "late_transactions", "late_share",
                    "average_delay_days", "max_delay_days"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions arriving 15 or more days after their date, per month and channel."""
    return build_late_arrival_report(Bank(spark, root))


# Reference SQL (DuckDB dialect).
ORPHAN_ACCOUNTS_SQL = f"""
WITH {VALID_CUSTOMER_ROWS_CTE}
SELECT account_id, customer_id FROM accounts a
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM valid_customers c WHERE c.customer_id = a.customer_id)
"""

REFERENTIAL_INTEGRITY_SQL = f"""
WITH {VALID_CUSTOMER_ROWS_CTE}
SELECT 'accounts.customer_id' AS child, 'customers.customer_id' AS parent, (SELECT count(*) FROM accounts) AS child_rows,
       (SELECT count(*) FROM accounts x WHERE x.customer_id IS NOT NULL
          AND x.customer_id NOT IN (SELECT customer_id FROM valid_customers)) AS orphan_rows
UNION ALL
SELECT 'loans.customer_id', 'customers.customer_id', (SELECT count(*) FROM loans),
       (SELECT count(*) FROM loans x WHERE x.customer_id IS NOT NULL
          AND x.customer_id NOT IN (SELECT customer_id FROM valid_customers))
UNION ALL
SELECT 'loan_snapshots.customer_id', 'customers.customer_id', (SELECT count(*) FROM loan_snapshots),
       (SELECT count(*) FROM loan_snapshots x WHERE x.customer_id IS NOT NULL
          AND x.customer_id NOT IN (SELECT customer_id FROM valid_customers))
UNION ALL
SELECT 'loan_snapshots.loan_id', 'loans.loan_id', (SELECT count(*) FROM loan_snapshots),
       (SELECT count(*) FROM loan_snapshots x WHERE x.loan_id IS NOT NULL
          AND x.loan_id NOT IN (SELECT loan_id FROM loans WHERE loan_id IS NOT NULL))
UNION ALL
SELECT 'account_transactions.account_id', 'accounts.account_id', (SELECT count(*) FROM account_transactions),
       (SELECT count(*) FROM account_transactions x WHERE x.account_id IS NOT NULL
          AND x.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))
UNION ALL
SELECT 'balance_snapshots.account_id', 'accounts.account_id', (SELECT count(*) FROM balance_snapshots),
       (SELECT count(*) FROM balance_snapshots x WHERE x.account_id IS NOT NULL
          AND x.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL))
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH {VALID_CUSTOMER_ROWS_CTE},
c AS (
  SELECT count(*) FILTER (WHERE full_name IS NULL) AS not_null_full_name,
         count(*) FILTER (WHERE region IS NULL) AS not_null_region,
         count(*) FILTER (WHERE segment IS NULL) AS not_null_segment,
         count(*) FILTER (WHERE annual_income IS NULL) AS not_null_annual_income,
         count(*) FILTER (WHERE tenure_months IS NULL) AS not_null_tenure_months,
         count(*) FILTER (WHERE vulnerability_flag IS NULL) AS not_null_vulnerability_flag,
         count(*) FILTER (WHERE data_classification IS NULL) AS not_null_data_classification,
         count(*) - count(DISTINCT customer_id) AS unique_customer_id,
         count(*) FILTER (WHERE length(customer_id) > 20) AS length_customer_id,
         count(*) FILTER (WHERE length(full_name) > 100) AS length_full_name,
         count(*) FILTER (WHERE length(region) > 30) AS length_region,
         count(*) FILTER (WHERE length(segment) > 30) AS length_segment,
         count(*) FILTER (WHERE length(data_classification) > 20) AS length_data_classification,
         count(*) FILTER (WHERE data_classification IS NOT NULL AND data_classification <> 'SYNTHETIC')
           AS check_data_classification
  FROM valid_customers
)
SELECT rule, violations FROM c UNPIVOT (violations FOR rule IN (COLUMNS(*)))
"""

WAREHOUSE_VALIDATION_CHECKS_SQL = f"""
WITH {RECONCILIATION_CTE}, {VALID_CUSTOMER_ROWS_CTE},
checks AS (
SELECT 'duplicate_transaction_ids' AS check_name,
       (SELECT count(*) FROM (SELECT transaction_id FROM clean_transactions t JOIN accounts a USING (account_id)
         WHERE t.transaction_date IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS value
UNION ALL
SELECT 'orphan_accounts', (SELECT count(*) FROM accounts a WHERE customer_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM valid_customers c WHERE c.customer_id = a.customer_id))
UNION ALL
SELECT 'failed_reconciliations', (SELECT count(*) FROM reconciliation WHERE status = 'FAIL')
)
SELECT check_name, value, value = 0 AS passed FROM checks
"""

DATA_QUALITY_REPORT_COUNTERS_SQL = f"""
WITH {PROFILE_CTE}, {RECONCILIATION_CTE.replace(CLEAN_TRANSACTIONS_CTE + ",", "", 1)}
SELECT (SELECT count(*) FROM customers) AS raw_customer_rows,
       (SELECT count(*) FROM valid_customers) AS valid_customers,
       (SELECT count(*) FROM account_transactions) AS raw_transaction_rows,
       (SELECT count(*) FROM clean_transactions) AS clean_transaction_rows,
       (SELECT count(*) FROM account_transactions) - (SELECT count(*) FROM clean_transactions)
         AS duplicate_transactions_removed,
       (SELECT count(*) FROM first_rows WHERE category IS NULL OR trim(category, ' ') = '')
         AS missing_categories_imputed,
       (SELECT count(*) FROM reconciliation WHERE status = 'FAIL') AS reconciliation_failures,
       (SELECT count(*) FROM profile WHERE top_5pct_flag = 1) AS top_5pct_customers
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTE},
dated AS (
  SELECT t.transaction_date, t.channel,
         date_diff('day', t.transaction_date, CAST(f.received_at AT TIME ZONE 'UTC' AS DATE)) AS delay
  FROM clean_transactions t JOIN first_rows f USING (transaction_id)
  WHERE t.transaction_date IS NOT NULL
)
SELECT strftime(transaction_date, '%Y-%m') AS year_month, channel, count(*) AS transactions,
       count(*) FILTER (WHERE delay >= 15) AS late_transactions,
       (count(*) FILTER (WHERE delay >= 15)) / count(*) AS late_share,
       avg(delay) AS average_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM dated GROUP BY ALL
"""
