"""Upserts of delivered snapshots into Silver tables keyed by (id, date).

The row with the highest ``ingest_seq`` per key wins, NULL values included, so
applying a batch twice or in any order gives the same table. The target is
partitioned by the key's date and a hash bucket of the whole key; a batch rewrites
only the (date, bucket) partitions it touches, each as the last delivery per key of
(current rows + batch rows). A monthly delivery therefore rewrites that month, not
the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.cleaning import last_delivery
from ledgerline.operators.lineage import materialize, temporary_tables
from ledgerline.schemas import BALANCE_SNAPSHOTS, LOAN_SNAPSHOTS
from ledgerline.session import shared_dir
from ledgerline.sources import runs

BUCKET = "_bucket"
DEFAULT_BUCKETS = 1
ROWS_PER_FILE = 1_000_000


def upsert_latest(updates: DataFrame, target_dir: str, keys: Sequence[str], seq: str = "ingest_seq",
                  buckets: int = DEFAULT_BUCKETS, date_key: str = "snapshot_date", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge ``updates`` into the table at ``target_dir`` (highest ``seq`` per key wins).

    ``date_key`` must be one of ``keys``; it and a hash bucket of the key are the
    partition columns, so only partitions present in the batch are read and
    replaced. One bucket per date suits monthly snapshots; with more, a small restatement rewrites less
    of its date. A target must keep its number. The batch is written once before it is merged, and a date
    is rewritten by as many tasks as it has ``rows_per_file``, whatever its buckets.
    """
    spark = updates.sparkSession
    keys = list(keys)
    parts = [date_key, BUCKET]
    with temporary_tables(spark):
        best = materialize(last_delivery(updates, keys, seq).withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets))), "delivery")
        merged = best
        if runs.exists(spark, target_dir):
            # The touched partitions: at most (dates in the batch) x buckets values.
            touched = best.select(*parts).distinct()
            dates = [r[0] for r in touched.select(date_key).distinct().collect()]
            if not dates:
                return
            # The schema is given: after an empty first delivery there is no file to take it from.
            current = (spark.read.schema(best.schema).parquet(target_dir).filter(F.col(date_key).isin(dates))
                       .join(F.broadcast(touched), parts, "left_semi"))
            merged = current.unionByName(best)
        files = [-(-r["count"] // rows_per_file) for r in merged.groupBy(date_key).count().collect()]
        # The salt deals the keys of a date over its files.
        salt = F.pmod(F.xxhash64(F.lit("file"), *keys), F.lit(max(files, default=1)))
        (last_delivery(merged, keys + [BUCKET], seq).repartition(sum(files) or 1, *parts, salt)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(target_dir))


def start_snapshot_upsert(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                          schema, keys: Sequence[str], file_glob: str = "*.parquet",
                          max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Stream delivered snapshot files and upsert each micro-batch; resumable from the checkpoint."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_latest(batch, target_dir, keys, buckets=buckets)

    return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_upserted(spark: SparkSession, target_dir: str, columns: Sequence[str], schema=None) -> DataFrame:
    """The upserted table; with ``schema`` (the delivered rows' schema) an empty or
    missing target reads as an empty table."""
    if schema is None:
        return spark.read.parquet(target_dir).select(*columns)
    full = T.StructType(list(schema) + [T.StructField(BUCKET, T.LongType(), True)])
    if not runs.exists(spark, target_dir):
        return spark.createDataFrame([], full).select(*columns)
    return spark.read.schema(full).parquet(target_dir).select(*columns)


BALANCE_COLUMNS = ["account_id", "snapshot_date", "closing_balance", "ingest_seq"]
LOAN_COLUMNS = ["loan_id", "snapshot_date", "customer_id", "outstanding_balance", "credit_limit", "utilisation_ratio",
                "days_past_due", "missed_payments_12m", "defaulted_next_12m", "ingest_seq"]


def _run(spark: SparkSession, root: str, table: str, schema, keys, columns, target_dir: str | None,
         checkpoint_dir: str | None) -> DataFrame:
    base = f"{shared_dir(spark).rstrip('/')}/upsert/{runs.new_run_id()}"
    target_dir, checkpoint_dir = target_dir or f"{base}/{table}", checkpoint_dir or f"{base}/checkpoint"
    source, pattern = runs.watch_location(spark, root, table)
    query = start_snapshot_upsert(spark, source, target_dir, checkpoint_dir, schema, keys,
                                  file_glob=pattern)
    query.awaitTermination()
    return read_upserted(spark, target_dir, columns, schema)


def balance_snapshot_upsert(spark: SparkSession, root: str, target_dir: str | None = None,
                            checkpoint_dir: str | None = None) -> DataFrame:
    """Upsert delivered balance snapshots by (account, date); the last delivery wins."""
    return _run(spark, root, "balance_snapshots", BALANCE_SNAPSHOTS, ["account_id", "snapshot_date"], BALANCE_COLUMNS,
                target_dir, checkpoint_dir)


def loan_snapshot_upsert(spark: SparkSession, root: str, target_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Upsert delivered loan snapshots by (loan, date); a restatement replaces the earlier delivery."""
    return _run(spark, root, "loan_snapshots", LOAN_SNAPSHOTS, ["loan_id", "snapshot_date"], LOAN_COLUMNS,
                target_dir, checkpoint_dir)


# Reference SQL (DuckDB dialect): the final state after all deliveries are applied.
BALANCE_SNAPSHOT_UPSERT_SQL = """
SELECT account_id, snapshot_date, closing_balance, ingest_seq FROM balance_snapshots
QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY ingest_seq DESC) = 1
"""

LOAN_SNAPSHOT_UPSERT_SQL = """
SELECT loan_id, snapshot_date, customer_id, outstanding_balance, credit_limit, utilisation_ratio, days_past_due,
       missed_payments_12m, defaulted_next_12m, ingest_seq FROM loan_snapshots
QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY ingest_seq DESC) = 1
"""
