"""Keeps the published monthly cash flow up to date with newly arrived transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import inflow, month_index, outflow
from ledgerline.operators.cleaning import clean_transactions, posted
from ledgerline.plans.bank import MOVEMENT_COLUMNS, Bank
from ledgerline.plans.cashflow import build_monthly_cashflow
from ledgerline.schemas import TOTAL
from ledgerline.session import output_dir
from ledgerline.sources.runs import discard, new_run_id, publish, published_runs, run_dir

CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _first_arrivals(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """The batch's transactions that are new or arrived before the row known so far, with that row as ``earlier``."""
    new = clean_transactions(arrived, MOVEMENT_COLUMNS)
    others = [c for c in MOVEMENT_COLUMNS if c not in ("transaction_id", "ingest_seq")]
    earlier = (known.join(new.select("transaction_id"), "transaction_id", "left_semi")
               .groupBy("transaction_id").agg(F.min(F.struct("ingest_seq", *others)).alias("earlier")))
    return (new.join(earlier, "transaction_id", "left")
            .filter(F.col("earlier").isNull() | (F.col("ingest_seq") < F.col("earlier.ingest_seq"))))


def _changes(arrivals: DataFrame) -> DataFrame:
    """What the arrivals add to each account and month, less what they replace."""
    columns = ["account_id", "transaction_date", "amount", "is_reversed"]
    rows = (arrivals.select(*columns, F.lit(1).alias("sign"))
            .unionByName(arrivals.filter("earlier IS NOT NULL").select(*(F.col(f"earlier.{c}") for c in columns), F.lit(-1).alias("sign"))))
    total = lambda amount: F.sum(amount * F.col("sign")).cast(TOTAL)
    return (posted(rows).filter("transaction_date IS NOT NULL").groupBy("account_id", month_index("transaction_date").alias("_m"))
            .agg(total(inflow("amount")).alias("_in"), total(outflow("amount")).alias("_out"), total(F.col("amount")).alias("_net"),
                 F.sum("sign").alias("_rows")))


def refresh_monthly_cashflow(bank: Bank, arrived: DataFrame, out_dir: str) -> DataFrame:
    """Add a batch of raw transactions to the monthly cash flow published under ``out_dir`` and return the new state.

    The state equals a rebuild from all batches, in whatever order they came; one applied twice changes nothing. Only
    the batch's own transactions are compared with earlier ones, and only sums per account and month are added up.
    Each run writes into a new folder that counts once it is complete; batches must be applied one at a time.
    """
    spark = bank.spark
    past = [run_dir(out_dir, run) for run in published_runs(spark, out_dir)]
    known = spark.read.parquet(*(f"{run}/arrivals" for run in past)) if past else clean_transactions(arrived, MOVEMENT_COLUMNS).limit(0)
    run = new_run_id()
    target = run_dir(out_dir, run)
    try:
        _first_arrivals(arrived, known.select(*MOVEMENT_COLUMNS)).write.parquet(f"{target}/arrivals")
        sums = _changes(spark.read.parquet(f"{target}/arrivals"))
        if past:
            sums = (sums.unionByName(spark.read.parquet(f"{past[-1]}/account_months")).groupBy("account_id", "_m")
                    .agg(*(F.sum(c).cast(TOTAL).alias(c) for c in ("_in", "_out", "_net")), F.sum("_rows").alias("_rows")))
        sums.filter("_rows > 0").write.parquet(f"{target}/account_months")
        monthly = build_monthly_cashflow(bank, spark.read.parquet(f"{target}/account_months")).drop("_m")
        monthly.write.parquet(f"{target}/monthly_cashflow")
    except BaseException:
        discard(spark, out_dir, run)
        raise
    publish(spark, out_dir, run)
    return spark.read.parquet(f"{target}/monthly_cashflow")


def changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customer months whose inflows or outflows differ between two states, or that only one of them has."""
    state = lambda table, when: table.select("customer_id", "year_month", F.col("inflows").alias(f"inflows_{when}"),
                                             F.col("outflows").alias(f"outflows_{when}"))
    change = F.when(F.col("inflows_before").isNull(), "added").when(F.col("inflows_after").isNull(), "removed").otherwise("changed")
    same = F.col("inflows_before").eqNullSafe(F.col("inflows_after")) & F.col("outflows_before").eqNullSafe(F.col("outflows_after"))
    return (state(before, "before").join(state(after, "after"), ["customer_id", "year_month"], "full").filter(~same)
            .select("customer_id", "year_month", change.alias("change"), "inflows_before", "inflows_after", "outflows_before", "outflows_after"))


def cashflow_incremental_refresh(spark: SparkSession, root: str, cutoff: dt.datetime = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Publish the monthly cash flow as of ``cutoff``, bring it up to date with later arrivals, and list what changed."""
    bank = Bank(spark, root)
    target = out_dir or f"{output_dir(spark)}/cashflow_refresh/{new_run_id()}"
    in_time = F.col("received_at") < F.lit(cutoff)
    before = refresh_monthly_cashflow(bank, bank.raw.transactions.filter(in_time), target)
    return changed_months(before, refresh_monthly_cashflow(bank, bank.raw.transactions.filter(~in_time), target))
