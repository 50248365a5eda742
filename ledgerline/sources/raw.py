"""Raw extract reader: one dataset per table under a root folder, Parquet or headed CSV."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas
from ledgerline.sources.files import read_csv, write_parquet_tables


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<root>/<name>.<fmt>`` with the table's fixed schema (no inference).

    ``fmt`` is ``parquet`` or ``csv``; CSV values are read as text and cast, a
    malformed value becoming NULL (the cleaning and quality jobs then catch it).
    """
    schema = schemas.RAW_TABLES[name]
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


EXTRACTS = ("customers", "accounts", "loans", "account_transactions", "balance_snapshots")


def load_csv_extracts(spark: SparkSession, delivery: str, target: str, names: Sequence[str] = EXTRACTS) -> dict[str, DataFrame]:
    """Load delivered CSV extracts ``<delivery>/<name>.csv`` into typed Parquet tables under ``target``.

    All headers are checked before anything is written, so a delivery that lacks a column loads nothing; the
    ``ValueError`` names the column. Returns the loaded tables by name.
    """
    return load_tables({name: read_raw(spark, delivery, name, "csv") for name in names}, target)


def load_tables(frames: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Write each frame below ``target`` and read it back, with the types it had."""
    paths = write_parquet_tables(frames, target)
    return {name: frame.sparkSession.read.schema(frame.schema).parquet(paths[name]) for name, frame in frames.items()}


class RawTables:
    """The raw extracts of one delivery, each read once per job.

    Jobs build all of their frames from one instance so that Spark sees a single
    scan per table and can reuse shuffles between branches of a plan.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @cached_property
    def loan_snapshots(self) -> DataFrame:
        return self.table("loan_snapshots")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("account_transactions")

    @cached_property
    def balance_snapshots(self) -> DataFrame:
        return self.table("balance_snapshots")

    @cached_property
    def account_status_history(self) -> DataFrame:
        return self.table("account_status_history")

    @cached_property
    def region_access(self) -> DataFrame:
        return self.table("region_access")
