"""A copy of the extracts for the development workspace, without names or original keys."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import is_blank
from ledgerline.session import output_dir
from ledgerline.sources.files import write_parquet_tables
from ledgerline.sources.raw import RawTables
from ledgerline.sources.runs import new_run_id, run_dir

COPIED = ("customers", "accounts", "loans", "loan_snapshots", "account_transactions", "balance_snapshots", "account_status_history")
KEYS = ("customer_id", "account_id", "loan_id", "transaction_id")
REMOVED = "REMOVED"


def pseudonym(key: str, secret: str) -> Column:
    """A text that stands for the key in every table; without the secret nobody can match it to a guessed key.

    Case and spaces count. Blank keys stay as they are, so checks for missing keys find the same rows.
    """
    return F.when(is_blank(key), F.col(key)).otherwise(F.sha2(F.concat_ws(":", F.lit(secret), F.col(key)).cast("binary"), 256))


def write_development_copy(raw: RawTables, target: str, secret: str) -> RawTables:
    """Write masked copies of the extracts below ``target``, row by row, and return them as extracts of their own.

    Names become a fixed text and birth years NULL; all other columns stay. Links hold, since equal
    keys get equal pseudonyms. Whoever can read this session's query plans can read the secret.
    """
    masked = {}
    for name in COPIED:
        table = raw.table(name)
        changes = {key: pseudonym(key, secret) for key in KEYS if key in table.columns}
        if name == "customers":
            changes |= {"full_name": F.lit(REMOVED), "birth_year": F.lit(None).cast(table.schema["birth_year"].dataType)}
        masked[f"{name}.parquet"] = table.withColumns(changes)
    write_parquet_tables(masked, target)
    return RawTables(raw.spark, target)


def development_copy(spark: SparkSession, root: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the copy into a new folder and list its transactions with their account's customer.

    The same ``secret`` gives the same pseudonyms in every run. Without one a random secret is used and forgotten.
    """
    target = run_dir(out_dir or f"{output_dir(spark)}/development_copy", new_run_id())
    copy = write_development_copy(RawTables(spark, root), target, secret or secrets.token_hex(32))
    return (copy.transactions.join(copy.accounts.select("account_id", "customer_id"), "account_id", "left")
            .select("ingest_seq", "transaction_id", "account_id", "customer_id", "amount"))
