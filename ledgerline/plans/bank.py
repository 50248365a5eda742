"""Shared frames of one job: raw extracts and the cleaned tables derived from them.

Every job builds on one ``Bank`` so that a frame used twice (say, clean
transactions feeding both flows and reconciliation) is one plan node and Spark
can reuse its shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import clean_transactions, keep_by_order, last_delivery, posted, reject_blank_keys
from ledgerline.sources.raw import RawTables

# Columns carried by the movement view of clean transactions (what ledgers and
# flows need); the full Silver row adds the descriptive columns.
MOVEMENT_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount", "is_reversed", "ingest_seq"]
SILVER_COLUMNS = ["transaction_id", "account_id", "transaction_date", "transaction_type", "category", "amount",
                  "balance_after", "channel", "is_reversed", "ingest_seq"]


class Bank:
    def __init__(self, spark: SparkSession, root: str, clean: DataFrame | None = None, fmt: str = "parquet"):
        """``clean`` optionally supplies already-cleaned transactions (say, a written
        Silver table) so that a pipeline deduplicates the raw feed only once;
        ``fmt`` is the format of the raw extracts (``parquet`` or ``csv``)."""
        self.spark = spark
        self.raw = RawTables(spark, root, fmt)
        self._clean = clean

    def with_clean(self, clean: DataFrame) -> "Bank":
        """The same extracts with transactions already cleaned (Silver columns)."""
        return Bank(self.spark, self.raw.root, clean, self.raw.fmt)

    # --- customers -------------------------------------------------------------
    @cached_property
    def valid_customers(self) -> DataFrame:
        """Customer rows with a usable ID (untrimmed), repeats kept."""
        return reject_blank_keys(self.raw.customers, "customer_id")

    @cached_property
    def customer_ids(self) -> DataFrame:
        """Distinct valid customer IDs."""
        return self.valid_customers.select("customer_id").distinct()

    @cached_property
    def customers(self) -> DataFrame:
        """One row per valid customer ID.

        When an ID is repeated, the row that sorts first over all of its columns
        is kept, so the choice is repeatable.
        """
        others = [c for c in self.valid_customers.columns if c != "customer_id"]
        return keep_by_order(self.valid_customers, ["customer_id"], others, "min")

    # --- transactions ----------------------------------------------------------
    @cached_property
    def silver_transactions(self) -> DataFrame:
        """First-arrived row per transaction ID with typed date and imputed category."""
        if self._clean is not None:
            return self._clean.select(*SILVER_COLUMNS)
        return clean_transactions(self.raw.transactions, SILVER_COLUMNS)

    @cached_property
    def movements(self) -> DataFrame:
        """Clean transactions narrowed to what ledgers need, date typed."""
        if self._clean is not None:
            return self._clean.select(*MOVEMENT_COLUMNS)
        return clean_transactions(self.raw.transactions, MOVEMENT_COLUMNS)

    @cached_property
    def posted_movements(self) -> DataFrame:
        return posted(self.movements)

    @cached_property
    def dated_posted_movements(self) -> DataFrame:
        """Posted movements with a readable date."""
        return self.posted_movements.filter(F.col("transaction_date").isNotNull())

    # --- snapshots -------------------------------------------------------------
    @cached_property
    def balance_snapshots(self) -> DataFrame:
        """One row per (account, date): the last delivery, NULL balance included."""
        return last_delivery(self.raw.balance_snapshots, ["account_id", "snapshot_date"])

    @cached_property
    def loan_snapshots(self) -> DataFrame:
        """One row per (loan, date): the last delivery (restatements win)."""
        return last_delivery(self.raw.loan_snapshots, ["loan_id", "snapshot_date"])

    @cached_property
    def account_statuses(self) -> DataFrame:
        """One status per (account, date): the last delivery."""
        return last_delivery(self.raw.account_status_history, ["account_id", "snapshot_date"])
