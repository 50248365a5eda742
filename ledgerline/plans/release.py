"""Releases the warehouse: publish to a staging database, check what was published, go live if all is well.

Every release has table files of its own. Going live points the live tables at them, which moves no data,
so whatever served the reports before stays on disk and can be pointed at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.pipelines import WAREHOUSE_TABLES, view_sql, write_warehouse
from ledgerline.session import output_dir
from ledgerline.sources import runs

STAGING, LIVE = "analytics_staging", "analytics"


def release_checks(spark: SparkSession, database: str = STAGING, allowed: int = 0) -> DataFrame:
    """Four counts over the tables and views that ``database`` holds now, each passed up to ``allowed``."""
    table = lambda name: spark.table(f"{database}.{name}")

    def unresolved(fact: str, key: str, dimension: str) -> DataFrame:
        """Rows whose key is missing or unknown to the dimension."""
        return table(fact).select(key).join(table(dimension).select(key), key, "left_anti").select(F.lit(1).alias("found"))

    repeated = table("fact_transaction").groupBy("transaction_id").agg(F.count(F.lit(1)).alias("found")).filter("found > 1")
    found = {
        "duplicate_transaction_ids": repeated,
        "orphan_accounts": unresolved("dim_account", "customer_key", "dim_customer"),
        "unresolved_facts": unresolved("fact_transaction", "account_key", "dim_account")
        .unionAll(unresolved("fact_balance_snapshot", "account_key", "dim_account"))
        .unionAll(unresolved("fact_loan_snapshot", "customer_key", "dim_customer")),
        "failed_reconciliations": table("balance_reconciliation").filter("status = 'FAIL'"),
    }
    rows = [(name, frame.count(), allowed) for name, frame in found.items()]
    checks = spark.createDataFrame(rows, "check_name string, value long, allowed long")
    return checks.withColumn("passed", F.col("value") <= F.col("allowed"))


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def _point_at(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def go_live(spark: SparkSession, staging: str = STAGING, live: str = LIVE) -> None:
    """Replace the live tables and views by the staged ones, all or none.

    Existing live tables must have the staged tables' columns; otherwise nothing is changed and
    ``ValueError`` names the table. If a step fails, every table already switched is switched back. The switch is
    a short series of catalog changes: a report that runs in that moment may see tables of both releases.
    """
    if not spark.catalog.databaseExists(live):
        spark.sql(f"CREATE DATABASE {live} LOCATION '{output_dir(spark)}/warehouse/{runs.new_run_id()}/{live}.db'")
    staged = {name: _location(spark, f"{staging}.{name}") for name in WAREHOUSE_TABLES}
    before = {name: _location(spark, f"{live}.{name}") for name in WAREHOUSE_TABLES if spark.catalog.tableExists(f"{live}.{name}")}
    for name in before:
        if spark.table(f"{live}.{name}").dtypes != spark.table(f"{staging}.{name}").dtypes:
            raise ValueError(f"{live}.{name} has other columns than {staging}.{name}")
    created = []
    try:
        for name, location in staged.items():
            if name in before:
                _point_at(spark, f"{live}.{name}", location)
            else:
                spark.sql(f"CREATE TABLE {live}.{name} USING parquet LOCATION '{location}'")
                created.append(name)
        for name, sql in view_sql(live).items():
            spark.sql(f"CREATE OR REPLACE VIEW {live}.{name} AS {sql}")
    except Exception:
        for name, location in before.items():
            _point_at(spark, f"{live}.{name}", location)
        for name in created:
            # A table with a location of its own leaves its files behind.
            spark.sql(f"DROP TABLE {live}.{name}")
        raise


def release_warehouse(spark: SparkSession, root: str, staging: str = STAGING, live: str = LIVE, allowed: int = 0) -> DataFrame:
    """Publish to ``staging``, check it, and go live only if every check passes.

    Returns the checks with ``released``, the same in all rows. A failed release leaves ``live`` as it was
    and its own tables in ``staging``, where the findings can be looked into.
    """
    write_warehouse(spark, root, staging, tables_under=f"{output_dir(spark)}/warehouse/{runs.new_run_id()}/{staging}")
    checks = release_checks(spark, staging, allowed)
    released = all(row["passed"] for row in checks.collect())
    if released:
        go_live(spark, staging, live)
    return checks.withColumn("released", F.lit(released))


def warehouse_release(spark: SparkSession, root: str, allowed: int = 0) -> DataFrame:
    """Release the warehouse to database ``analytics`` if the staged tables pass all four checks."""
    return release_warehouse(spark, root, allowed=allowed)

