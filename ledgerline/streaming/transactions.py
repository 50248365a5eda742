"""Streaming load of arriving transaction extracts into the Silver transaction table.

The winning row per transaction ID (smallest ``ingest_seq``) is kept in the
streaming state store, so each micro-batch only touches the keys it carries and
never rescans the target. Every emitted key is classified:

* first seen in this batch: its winner is appended;
* seen before, and this batch brought a smaller ``ingest_seq``: the old row is
  removed from the partition that held it and the new winner is written;
* otherwise (a later copy or re-delivery): nothing changes.

The target is partitioned by the micro-batch (epoch) that wrote each row and by a hash
bucket of its ID; a large batch has many buckets. An earlier arrival rewrites only the
bucket that held its transaction, and replaying a batch after a crash rewrites
the same partitions with the same rows. Progress and state live in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import impute_blank, parse_iso_date
from ledgerline.schemas import TRANSACTIONS
from ledgerline.session import shared_dir
from ledgerline.sources import runs

SILVER_COLUMNS = ["transaction_id", "account_id", "transaction_date", "transaction_type", "category", "amount",
                  "channel", "is_reversed", "ingest_seq"]
EPOCH, BUCKET = "_epoch", "_bucket"
ROWS_PER_BUCKET = 500_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_backed_state(spark: SparkSession) -> None:
    """State grows with the number of distinct IDs; keep it in RocksDB unless configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB)


def read_transaction_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRANSACTIONS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def winners_by_id(stream: DataFrame) -> DataFrame:
    """Per transaction ID: the smallest-``ingest_seq`` row so far and when the ID was first/last seen.

    ``current_timestamp`` is the micro-batch time, recorded in the offset log, so
    it is the same when a batch is replayed.
    """
    cols = [c for c in SILVER_COLUMNS if c not in ("transaction_id", "ingest_seq")]
    tagged = stream.withColumn("_batch_time", F.current_timestamp())
    return tagged.groupBy("transaction_id").agg(
        F.min(F.struct("ingest_seq", "_batch_time", *cols)).alias("_w"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"))


def _silver_rows(winners: DataFrame) -> DataFrame:
    return winners.select(
        "transaction_id", F.col("_w.account_id").alias("account_id"),
        parse_iso_date(F.col("_w.transaction_date")).alias("transaction_date"),
        F.col("_w.transaction_type").alias("transaction_type"),
        impute_blank(F.col("_w.category")).alias("category"), F.col("_w.amount").alias("amount"),
        F.col("_w.channel").alias("channel"), F.col("_w.is_reversed").alias("is_reversed"),
        F.col("_w.ingest_seq").alias("ingest_seq"))


def apply_batch(target_dir: str, rows_per_bucket: int = ROWS_PER_BUCKET):
    """foreachBatch function merging one micro-batch of winners into the target.

    The batch is cut into buckets of about ``rows_per_bucket`` rows; a batch holds the same rows
    when it is replayed, and so the same buckets.
    """
    parts = [EPOCH, BUCKET]

    def merge(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        first_here = F.col("_first_seen") == F.col("_last_seen")
        winner_here = F.col("_w._batch_time") == F.col("_last_seen")
        changed = batch.filter(first_here | winner_here).select(
            "transaction_id", "_w", (~first_here).alias("_replaces")).persist()
        try:
            replacing = changed.filter(F.col("_replaces")).select("transaction_id")
            if runs.exists(spark, target_dir) and not replacing.isEmpty():
                current = spark.read.schema(SILVER_SCHEMA).parquet(target_dir)
                stale = (current.join(replacing, "transaction_id", "left_semi").filter(F.col(EPOCH) != epoch_id)
                         .select(*parts).distinct())
                held = [tuple(r) for r in stale.collect()]
                if held:
                    touched = spark.createDataFrame(held, f"{EPOCH} long, {BUCKET} int")
                    kept = (current.join(F.broadcast(touched), parts, "left_semi")
                            .join(replacing, "transaction_id", "left_anti"))
                    filled = {tuple(r) for r in kept.select(*parts).distinct().collect()}
                    # Overwriting leaves a partition alone that gets no rows; a blank row takes the
                    # place of the last one that was replaced, and readers skip it.
                    emptied = [place for place in held if place not in filled]
                    if emptied:
                        kept = kept.unionByName(spark.createDataFrame(emptied, touched.schema), allowMissingColumns=True)
                    (kept.repartition(len(held), *parts).write.mode("overwrite")
                     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(target_dir))
            buckets = max(1, -(-changed.count() // rows_per_bucket))
            bucket = F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int")
            rows = _silver_rows(changed).withColumns({EPOCH: F.lit(epoch_id).cast("long"), BUCKET: bucket})
            (rows.repartition(buckets, BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).parquet(target_dir))
        finally:
            changed.unpersist()

    return merge


def start_transaction_ingest(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                             file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the streaming Silver transaction load."""
    _use_disk_backed_state(spark)
    winners = winners_by_id(read_transaction_stream(spark, source_dir, file_glob, max_files_per_trigger))
    writer = (winners.writeStream.outputMode("update").foreachBatch(apply_batch(target_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


SILVER_SCHEMA = T.StructType([f for f in TRANSACTIONS if f.name in SILVER_COLUMNS and f.name != "transaction_date"]
                             + [T.StructField("transaction_date", T.DateType(), True),
                                T.StructField(EPOCH, T.LongType(), True), T.StructField(BUCKET, T.IntegerType(), True)])


def read_silver_transactions(spark: SparkSession, target_dir: str) -> DataFrame:
    """The Silver transaction table (empty, with its schema, before anything arrived)."""
    if not runs.exists(spark, target_dir):
        return spark.createDataFrame([], SILVER_SCHEMA).select(*SILVER_COLUMNS)
    return (spark.read.schema(SILVER_SCHEMA).parquet(target_dir).filter(F.col("ingest_seq").isNotNull())
            .select(*SILVER_COLUMNS))


def transaction_stream_ingest(spark: SparkSession, root: str, target_dir: str | None = None,
                              checkpoint_dir: str | None = None) -> DataFrame:
    """Stream the raw transaction extract into a Silver table and return the table."""
    run = runs.new_run_id()
    base = f"{shared_dir(spark).rstrip('/')}/stream/{run}"
    target_dir = target_dir or f"{base}/silver_transactions"
    checkpoint_dir = checkpoint_dir or f"{base}/checkpoint"
    source, pattern = runs.watch_location(spark, root, "account_transactions")
    query = start_transaction_ingest(spark, source, target_dir, checkpoint_dir, file_glob=pattern)
    query.awaitTermination()
    return read_silver_transactions(spark, target_dir)
