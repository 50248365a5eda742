"""Batch pipelines: Bronze landing, the gated Silver build, the Gold build with its
quality report, and publishing the star schema to the catalog.

Every pipeline writes into a new run folder under its output folder and publishes
the run only after all of it is written and its gates pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.cleaning import first_arrival, impute_category, standardise_date
from ledgerline.operators.lineage import materialize, temporary_tables
from ledgerline.plans.bank import Bank
from ledgerline.plans.ledger import build_reconciliation
from ledgerline.plans.quality import build_data_quality_report
from ledgerline.plans.risk import (build_customer_risk_profile, build_customer_risk_ranking, build_fact_loan_snapshot,
                                   build_scored_loan_snapshots)
from ledgerline.plans.star import (CALENDAR_END, CALENDAR_START, build_date_dimension, build_dim_account,
                                   build_dim_customer, build_dim_risk_band, build_fact_balance_snapshot,
                                   build_fact_transaction)
from ledgerline.schemas import MONEY, TRANSACTIONS
from ledgerline.session import output_dir, shared_dir
from ledgerline.sources import runs


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or f"{output_dir(spark)}/{name}"


# --- Bronze --------------------------------------------------------------------

def land_bronze(spark: SparkSession, source_path: str, bronze_dir: str, batch_id: str) -> DataFrame:
    """Land one raw transaction extract unchanged, with batch ID, source file and row.

    The Bronze folder is partitioned by ``batch_id``; rerunning a batch replaces
    that batch's partition only (dynamic partition overwrite), other batches stay.
    ``source_file`` is the file's path (local files without the ``file:`` scheme)
    and ``source_row`` the 1-based position of the row inside that Parquet file.
    """
    raw = spark.read.schema(TRANSACTIONS).parquet(source_path)
    landed = raw.select(*[F.col(f.name) for f in TRANSACTIONS],
                        F.lit(batch_id).alias("batch_id"),
                        F.regexp_replace(F.col("_metadata.file_path"), "^file:", "").alias("source_file"),
                        (F.col("_metadata.row_index") + 1).cast("long").alias("source_row"))
    if landed.isEmpty():
        # Overwriting leaves a partition alone that gets no rows, so an empty extract lands as one
        # blank row at position 0, which readers skip.
        blank = T.StructType([f for f in BRONZE_SCHEMA if f.name != "batch_id"])
        landed = (spark.createDataFrame([tuple([None] * len(blank))], blank)
                  .withColumns({"source_row": F.lit(0).cast("long"), "batch_id": F.lit(batch_id)}))
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(bronze_dir))
    return read_bronze(spark, bronze_dir).filter(F.col("batch_id") == batch_id)


BRONZE_SCHEMA = T.StructType(list(TRANSACTIONS) + [T.StructField("source_file", T.StringType(), True),
                                                   T.StructField("source_row", T.LongType(), True),
                                                   T.StructField("batch_id", T.StringType(), True)])


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every landed batch (an empty table before the first landing)."""
    columns = [f.name for f in TRANSACTIONS] + ["batch_id", "source_file", "source_row"]
    if not runs.exists(spark, bronze_dir):
        return spark.createDataFrame([], BRONZE_SCHEMA).select(*columns)
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_dir).filter(F.col("source_row") > 0).select(*columns)


def bronze_ingest(spark: SparkSession, root: str, batch_id: str = "batch-000001",
                  bronze_dir: str | None = None) -> DataFrame:
    """Land the raw transaction extract in Bronze as one batch and return the landed rows."""
    return land_bronze(spark, f"{root.rstrip('/')}/account_transactions.parquet",
                       _out(spark, bronze_dir, "bronze/account_transactions"), batch_id)


# --- Silver --------------------------------------------------------------------

SILVER_TABLES = ("dim_customer", "dim_account", "fact_transaction", "fact_balance_snapshot", "balance_reconciliation")


def write_clean_transactions(spark: SparkSession, root: str, path: str, fmt: str = "parquet") -> tuple[Bank, int]:
    """Clean the raw feed once and write it with all of its columns.

    Returns a Bank that reads it back and the number of categories filled in, counted while
    writing. Every later table of the run builds on the written transactions, so the
    largest shuffle of the run happens once and the lineage is cut there.
    """
    seen = Observation()
    first = first_arrival(Bank(spark, root, fmt=fmt).raw.transactions)
    clean = (impute_category(standardise_date(first), flag="_imputed")
             .observe(seen, F.count_if("_imputed").alias("imputed")).drop("_imputed"))
    clean.write.mode("errorifexists").parquet(path)
    return Bank(spark, root, clean=spark.read.schema(clean.schema).parquet(path), fmt=fmt), seen.get["imputed"]


def silver_frames(bank: Bank) -> dict[str, DataFrame]:
    """The Silver tables besides transactions: valid customers, accounts, last-delivered
    balance snapshots and the reconciliation."""
    return {
        "dim_customer": bank.valid_customers,
        "dim_account": bank.raw.accounts,
        "fact_balance_snapshot": bank.balance_snapshots,
        "balance_reconciliation": build_reconciliation(bank),
    }


def silver_gates(tables: dict[str, DataFrame], expected_customers: int | None = None) -> DataFrame:
    """Three gates computed from the written tables."""
    customers = tables["dim_customer"].agg(F.count(F.lit(1)).alias("o"))
    tx = tables["fact_transaction"].agg((F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("o"))
    fails = tables["balance_reconciliation"].agg(F.count_if(F.col("status") == "FAIL").alias("o"))
    expected = F.lit(expected_customers).cast("long")
    rows = (customers.select(F.lit("valid_customer_count").alias("gate"), "o", expected.alias("e"))
            .unionByName(tx.select(F.lit("unique_transaction_ids").alias("gate"), "o", F.lit(0).cast("long").alias("e")))
            .unionByName(fails.select(F.lit("reconciliation_failures").alias("gate"), "o",
                                      F.lit(0).cast("long").alias("e"))))
    return rows.select("gate", F.col("o").cast("long").alias("observed"), F.col("e").alias("expected"),
                       (F.col("e").isNull() | (F.col("o") == F.col("e"))).alias("passed"))


def run_silver(spark: SparkSession, root: str, out_dir: str, expected_customers: int | None = None,
               run_id: str | None = None, fmt: str = "parquet") -> tuple[DataFrame, str | None]:
    """Write the Silver tables to a new run folder, gate them, and publish only if all gates pass.

    Returns the gate rows (materialised) and the published run folder, or None
    when a gate failed (the unpublished run folder is removed).
    """
    run_id = run_id or runs.new_run_id()
    folder = runs.run_dir(out_dir, run_id)
    bank, _ = write_clean_transactions(spark, root, f"{folder}/fact_transaction", fmt)
    for name, frame in silver_frames(bank).items():
        frame.write.mode("errorifexists").parquet(f"{folder}/{name}")
    written = {name: spark.read.parquet(f"{folder}/{name}") for name in SILVER_TABLES}
    gates = silver_gates(written, expected_customers)
    rows = gates.collect()
    result = spark.createDataFrame(rows, gates.schema)
    if all(r["passed"] for r in rows):
        runs.publish(spark, out_dir, run_id)
        return result, folder
    runs.discard(spark, out_dir, run_id)
    return result, None


def silver_build(spark: SparkSession, root: str, out_dir: str | None = None,
                 expected_customers: int | None = None) -> DataFrame:
    """Gated Silver build; returns one row per gate."""
    gates, _ = run_silver(spark, root, _out(spark, out_dir, "silver"), expected_customers)
    return gates


# --- Gold ----------------------------------------------------------------------

GOLD_TABLES = ("dim_customer", "dim_account", "fact_loan_snapshot", "fact_transaction", "fact_balance_snapshot",
               "customer_risk_profile", "balance_reconciliation", "dim_date")


def gold_frames(bank: Bank, first_day: dt.date, last_day: dt.date) -> dict[str, DataFrame]:
    """The Gold tables besides transactions (written first by :func:`run_gold`)."""
    return {
        "dim_customer": bank.valid_customers,
        "dim_account": bank.raw.accounts,
        "fact_loan_snapshot": bank.raw.loans,
        "fact_balance_snapshot": bank.raw.balance_snapshots,
        "customer_risk_profile": build_customer_risk_profile(bank),
        "balance_reconciliation": build_reconciliation(bank),
        "dim_date": build_date_dimension(bank.spark, first_day, last_day + dt.timedelta(days=1)),
    }


def run_gold(spark: SparkSession, root: str, out_dir: str, seed: int = 0, run_time: dt.datetime | None = None,
             run_id: str | None = None, fmt: str = "parquet", first_day: dt.date = CALENDAR_START,
             last_day: dt.date = CALENDAR_END - dt.timedelta(days=1)) -> tuple[DataFrame, str]:
    """Write the eight tables and the JSON quality report into a new run folder, then publish.

    ``first_day`` and ``last_day`` bound the calendar. Any failure before the marker leaves the
    previous published run in place.
    """
    run_id = run_id or runs.new_run_id()
    folder = runs.run_dir(out_dir, run_id)
    try:
        bank, imputed = write_clean_transactions(spark, root, f"{folder}/fact_transaction", fmt)
        with temporary_tables(spark):
            for name, frame in gold_frames(bank, first_day, last_day).items():
                frame.write.mode("errorifexists").parquet(f"{folder}/{name}")
        report = build_data_quality_report(
            bank, seed, run_time, reconciliation=spark.read.parquet(f"{folder}/balance_reconciliation"),
            profile=spark.read.parquet(f"{folder}/customer_risk_profile"), imputed=imputed)
        report.coalesce(1).write.mode("errorifexists").json(f"{folder}/data_quality_report")
    except Exception:
        runs.discard(spark, out_dir, run_id)
        raise
    counts = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in GOLD_TABLES]
    runs.publish(spark, out_dir, run_id)
    return spark.createDataFrame(counts, "table_name string, rows bigint"), folder


def gold_build(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = 0,
               run_time: dt.datetime | None = None, first_day: dt.date = CALENDAR_START,
               last_day: dt.date = CALENDAR_END - dt.timedelta(days=1)) -> DataFrame:
    """Full batch run with a calendar from ``first_day`` to ``last_day``; one row per published table with its row count."""
    counts, _ = run_gold(spark, root, _out(spark, out_dir, "gold"), seed, run_time, first_day=first_day, last_day=last_day)
    return counts


# --- Warehouse -------------------------------------------------------------------

WAREHOUSE_TABLES = ("dim_date", "dim_customer", "dim_account", "dim_risk_band", "fact_transaction",
                    "fact_loan_snapshot", "fact_balance_snapshot")
WAREHOUSE_VIEWS = ("customer_monthly_cashflow", "customer_risk_ranking", "executive_risk_mi", "balance_reconciliation")


def warehouse_tables(bank: Bank) -> dict[str, DataFrame]:
    """The seven tables; the dimensions also carry what only the raw extracts tell.

    ``dim_customer`` has the number of source rows of each ID and the customer's rank and
    ventile in the risk ranking; ``dim_account`` has the posted movement without a readable
    date, which no dated fact can hold. The views need all of them.
    """
    customers = build_dim_customer(bank)
    accounts = build_dim_account(bank, customers)
    source_rows = bank.valid_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("source_rows"))
    # Both the ranking and the loan fact need every snapshot's score.
    scored = materialize(build_scored_loan_snapshots(bank), "scored_snapshots")
    ranks = build_customer_risk_ranking(bank, scored=scored).select("customer_id", "risk_rank", "risk_ventile")
    undated = (bank.silver_transactions.filter(F.col("transaction_date").isNull() & (F.col("is_reversed") == 0))
               .groupBy("account_id").agg(F.sum("amount").cast(MONEY).alias("undated_movement")))
    return {
        "dim_date": build_date_dimension(bank.spark),
        "dim_customer": customers.join(source_rows, "customer_id", "left").join(ranks, "customer_id", "left"),
        "dim_account": accounts.join(undated, "account_id", "left"),
        "dim_risk_band": build_dim_risk_band(bank.spark),
        "fact_transaction": build_fact_transaction(bank, accounts),
        "fact_loan_snapshot": build_fact_loan_snapshot(bank, customers, scored=scored),
        "fact_balance_snapshot": build_fact_balance_snapshot(bank, accounts),
    }


def view_sql(db: str) -> dict[str, str]:
    """SQL of the four report views over the published tables of ``db``.

    Facts are summed per account before they meet a dimension, so a busy account costs no
    more than another; months come from the date key, so any date counts.
    """
    return {
        "customer_monthly_cashflow": f"""
SELECT customer_id, INT(month DIV 100) AS calendar_year, INT(month % 100) AS month_number,
       CONCAT_WS('-', LEFT(month, 4), RIGHT(month, 2)) AS year_month,
       CAST(received AS DECIMAL(18,2)) AS inflows, CAST(paid AS DECIMAL(18,2)) AS outflows,
       CAST(received - paid AS DECIMAL(18,2)) AS net_cashflow,
       AVG(DOUBLE(received - paid)) OVER (PARTITION BY customer_id ORDER BY month ROWS 2 PRECEDING) AS rolling_3m_avg_net_cashflow,
       AVG(DOUBLE(paid)) OVER (PARTITION BY customer_id ORDER BY month ROWS 5 PRECEDING) AS rolling_6m_avg_outflows
FROM (
  SELECT owner.customer_id, month, SUM(credits * owner.source_rows) AS received, SUM(debits * owner.source_rows) AS paid
  FROM (SELECT account_key, date_key DIV 100 AS month, SUM(GREATEST(amount, 0)) AS credits, SUM(GREATEST(-amount, 0)) AS debits
        FROM {db}.fact_transaction WHERE is_reversed = 0 GROUP BY ALL)
  JOIN {db}.dim_account USING (account_key)
  JOIN {db}.dim_customer AS owner USING (customer_key)
  GROUP BY ALL
)""",
        "customer_risk_ranking": f"""
SELECT customer_id, region, segment, newest.outstanding_balance, newest.utilisation_ratio, newest.days_past_due,
       newest.missed_payments_12m, newest.risk_score, risk_band, risk_rank, risk_ventile,
       INT(risk_ventile = 1) AS top_5pct_flag
FROM (SELECT customer_key,
             MAX_BY(STRUCT(outstanding_balance, utilisation_ratio, days_past_due, missed_payments_12m, risk_score, risk_band_key),
                    STRUCT(snapshot_date_key, loan_id)) AS newest
      FROM {db}.fact_loan_snapshot GROUP BY customer_key)
JOIN {db}.dim_customer USING (customer_key)
JOIN {db}.dim_risk_band AS band ON band.risk_band_key = newest.risk_band_key
WHERE risk_rank IS NOT NULL""",
        "executive_risk_mi": f"""
SELECT region, risk_band, customers, exposure, average_risk_score,
       CAST(COALESCE(late_exposure, 0) AS DECIMAL(28,2)) AS exposure_30_plus_dpd,
       CAST(ROUND(CAST(late AS DECIMAL(20,0)) / CAST(customers AS DECIMAL(20,0)), 4) AS DECIMAL(9,4)) AS customer_arrears_rate
FROM (SELECT region, risk_band, COUNT(*) AS customers, CAST(SUM(outstanding_balance) AS DECIMAL(28,2)) AS exposure,
             AVG(DOUBLE(risk_score)) AS average_risk_score, COUNT_IF(days_past_due >= 30) AS late,
             SUM(outstanding_balance) FILTER (WHERE days_past_due >= 30) AS late_exposure
      FROM {db}.customer_risk_ranking GROUP BY ALL)""",
        "balance_reconciliation": f"""
SELECT account_id, opening_balance, net_movement, reported_closing_balance,
       CAST(expected AS DECIMAL(18,2)) AS calculated_closing_balance,
       CAST(expected - reported_closing_balance AS DECIMAL(18,2)) AS difference,
       IF(expected - reported_closing_balance BETWEEN -0.01 AND 0.01, 'PASS', 'FAIL') AS status
FROM (
  SELECT account_id, opening_balance, reported_closing_balance,
         CAST(COALESCE(dated, 0) + COALESCE(undated_movement, 0) AS DECIMAL(18,2)) AS net_movement,
         opening_balance + COALESCE(dated, 0) + COALESCE(undated_movement, 0) AS expected
  FROM (SELECT account_key, MAX_BY(closing_balance, snapshot_date_key) AS reported_closing_balance
        FROM {db}.fact_balance_snapshot GROUP BY account_key)
  JOIN {db}.dim_account USING (account_key)
  LEFT JOIN (SELECT account_key, SUM(amount) AS dated FROM {db}.fact_transaction WHERE is_reversed = 0 GROUP BY account_key)
       USING (account_key)
)""",
    }


def write_warehouse(spark: SparkSession, root: str, database: str = "analytics",
                    location: str | None = None, tables_under: str | None = None) -> None:
    """Create ``database`` if missing, replace its seven typed tables and four views.

    A database created here gets its own folder (``location``, by default a new
    run folder under the shared checkpoint folder), so table folders left by an
    earlier catalog never collide with the new tables. Surrogate keys are dense
    from 1 and depend only on the data, so every run over the same input publishes
    the same keys. The tables lie in ``tables_under``, a folder not used before (by default a new run
    folder), and publishing again leaves their files alone.
    """
    tables_under = tables_under or f"{output_dir(spark)}/warehouse/{runs.new_run_id()}/{database}"
    if not spark.catalog.databaseExists(database):
        location = location or f"{shared_dir(spark).rstrip('/')}/warehouse/{runs.new_run_id()}/{database}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    with temporary_tables(spark):
        bank = Bank(spark, root)
        bank = bank.with_clean(materialize(bank.silver_transactions, "clean_transactions"))
        for name, frame in warehouse_tables(bank).items():
            frame.write.mode("overwrite").option("path", f"{tables_under}/{name}").saveAsTable(f"{database}.{name}")
    for name, sql in view_sql(database).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql}")


def publish_warehouse(spark: SparkSession, root: str, database: str = "analytics",
                      location: str | None = None, tables_under: str | None = None) -> DataFrame:
    """Publish as :func:`write_warehouse` does and return each object with its row count."""
    write_warehouse(spark, root, database, location, tables_under)
    rows = [(name, "table", spark.table(f"{database}.{name}").count()) for name in WAREHOUSE_TABLES]
    rows += [(name, "view", spark.table(f"{database}.{name}").count()) for name in WAREHOUSE_VIEWS]
    return spark.createDataFrame(rows, "object_name string, kind string, rows bigint")


def published_warehouse_checks(spark: SparkSession, database: str = "analytics") -> DataFrame:
    """Release gate over the published tables: repeated facts, accounts without an owner, failed reconciliations.

    Each count should be 0. It reads what was published, so it also catches faults of the publishing itself.
    """
    repeated = (spark.table(f"{database}.fact_transaction").groupBy("transaction_id").count().filter("count > 1")
                .select(F.lit("duplicate_transaction_ids").alias("check_name")))
    ownerless = (spark.table(f"{database}.dim_account").filter("customer_key IS NULL")
                 .select(F.lit("orphan_accounts").alias("check_name")))
    failed = (spark.table(f"{database}.balance_reconciliation").filter("status = 'FAIL'")
              .select(F.lit("failed_reconciliations").alias("check_name")))
    names = spark.createDataFrame([(n,) for n in ("duplicate_transaction_ids", "orphan_accounts", "failed_reconciliations")],
                                  "check_name string")
    found = repeated.unionAll(ownerless).unionAll(failed).groupBy("check_name").agg(F.count(F.lit(1)).alias("n"))
    value = F.coalesce("n", F.lit(0)).cast("long")
    return names.join(found, "check_name", "left").select("check_name", value.alias("value"), (value == 0).alias("passed"))


def warehouse_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star schema as catalog tables and report views in database ``analytics``."""
    return publish_warehouse(spark, root)
