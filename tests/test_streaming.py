"""Streaming Silver load and snapshot upserts: any batching, restarts and replays."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.cleaning import last_delivery
from ledgerline.plans.silver import clean_transactions
from ledgerline.schemas import BALANCE_SNAPSHOTS, TRANSACTIONS
from ledgerline.streaming.snapshots import read_upserted, start_snapshot_upsert, upsert_latest
from ledgerline.streaming.transactions import apply_batch, read_silver_transactions, start_transaction_ingest, \
    winners_by_id
from tests.conftest import data_root


def _split(spark, df, folder, parts, salt):
    """Write ``df`` as ``parts`` files, rows spread by a hash so arrival order is scrambled."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64("ingest_seq", F.lit(salt)), F.lit(parts)))
    for p in range(parts):
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))


def _land(src_folder, dst_folder, part):
    """Move one delivered file into the watched folder (as an upstream system would)."""
    src = os.path.join(src_folder, f"part{part}")
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dst_folder, f"delivery-{part}-{name}"))


def test_stream_equals_batch_cleaning_across_restarts(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    raw = spark.read.schema(TRANSACTIONS).parquet(f"{root}/account_transactions.parquet")
    staged, watched = os.path.join(scratch, "staged"), os.path.join(scratch, "watched")
    os.makedirs(watched)
    _split(spark, raw, staged, 4, salt=11)
    target, ckpt = os.path.join(scratch, "silver"), os.path.join(scratch, "ckpt")
    for batch in ([0, 1], [2], [3]):
        for part in batch:
            _land(staged, watched, part)
        start_transaction_ingest(spark, watched, target, ckpt, max_files_per_trigger=1).awaitTermination()
    got = read_silver_transactions(spark, target)
    want = clean_transactions(spark, root)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replaying_a_batch_changes_nothing(spark, scratch):
    # Made-up rows: T1's first delivery arrives in the second batch.
    schema = "transaction_id string, account_id string, transaction_date string, transaction_type string, " \
             "category string, amount decimal(18,2), channel string, is_reversed int, ingest_seq long"
    first = spark.createDataFrame([("T1", "A", "2025-01-01", "Credit", "x", Decimal(5), "App", 0, 9),
                                   ("T2", "A", "2025-01-01", "Credit", "y", Decimal(1), "App", 0, 3)], schema)
    target = os.path.join(scratch, "silver")
    merge = apply_batch(target)
    batch0 = winners_by_id(first)
    merge(batch0, 0)
    merge(batch0, 0)
    rows = {r.transaction_id: r.ingest_seq for r in read_silver_transactions(spark, target).collect()}
    assert rows == {"T1": 9, "T2": 3}


def test_snapshot_upsert_is_order_independent_and_idempotent(spark, scratch):
    root = os.path.join(data_root(), "odd")
    snaps = spark.read.schema(BALANCE_SNAPSHOTS).parquet(f"{root}/balance_snapshots.parquet")
    parts = [snaps.filter(F.pmod(F.col("ingest_seq"), F.lit(3)) == i) for i in range(3)]
    keys = ["account_id", "snapshot_date"]
    cols = ["account_id", "snapshot_date", "closing_balance", "ingest_seq"]
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for p in (parts[0], parts[1], parts[2], parts[1]):
        upsert_latest(p, a, keys, buckets=5)
    for p in (parts[2], parts[2], parts[0], parts[1]):
        upsert_latest(p, b, keys, buckets=5)
    want = last_delivery(snaps, keys).select(*cols)
    for folder in (a, b):
        got = read_upserted(spark, folder, cols)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_streamed_snapshot_upsert_resumes(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    snaps = spark.read.schema(BALANCE_SNAPSHOTS).parquet(f"{root}/balance_snapshots.parquet")
    staged, watched = os.path.join(scratch, "staged"), os.path.join(scratch, "watched")
    os.makedirs(watched)
    _split(spark, snaps, staged, 3, salt=5)
    target, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    keys = ["account_id", "snapshot_date"]
    for part in range(3):
        _land(staged, watched, part)
        start_snapshot_upsert(spark, watched, target, ckpt, BALANCE_SNAPSHOTS, keys).awaitTermination()
    cols = ["account_id", "snapshot_date", "closing_balance", "ingest_seq"]
    got = read_upserted(spark, target, cols)
    want = last_delivery(snaps, keys).select(*cols)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_empty_feed_gives_an_empty_typed_table(spark, scratch):
    from ledgerline.schemas import RAW_TABLES
    from ledgerline.streaming.snapshots import balance_snapshot_upsert
    from ledgerline.streaming.transactions import transaction_stream_ingest

    for table in ("account_transactions", "balance_snapshots"):
        spark.createDataFrame([], RAW_TABLES[table]).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    silver = transaction_stream_ingest(spark, scratch)
    assert silver.count() == 0 and silver.columns[0] == "transaction_id"
    assert dict(silver.dtypes)["transaction_date"] == "date"
    snaps = balance_snapshot_upsert(spark, scratch)
    assert snaps.count() == 0 and snaps.columns == ["account_id", "snapshot_date", "closing_balance", "ingest_seq"]


def test_extracts_written_as_folders_are_streamed(spark, scratch):
    from ledgerline.plans.silver import clean_transactions as batch_clean
    from ledgerline.streaming.transactions import transaction_stream_ingest

    root = os.path.join(data_root(), "sf0.001")
    raw = spark.read.schema(TRANSACTIONS).parquet(f"{root}/account_transactions.parquet")
    raw.repartition(3).write.parquet(os.path.join(scratch, "account_transactions.parquet"))
    got = transaction_stream_ingest(spark, scratch)
    want = batch_clean(spark, root)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_a_late_first_delivery_replaces_the_only_row_of_its_batch(spark, scratch):
    # Made-up rows: the same transaction arrives with order 9, then with order 3.
    schema = "transaction_id string, account_id string, transaction_date string, transaction_type string, " \
             "category string, amount decimal(18,2), channel string, is_reversed int, ingest_seq long"
    staged, watched = os.path.join(scratch, "staged"), os.path.join(scratch, "watched")
    os.makedirs(watched)
    for part, seq in enumerate((9, 3)):
        spark.createDataFrame([("T1", "A", "2025-01-01", "Credit", "x", Decimal(seq), "App", 0, seq)], schema) \
            .coalesce(1).write.parquet(os.path.join(staged, f"part{part}"))
    target, ckpt = os.path.join(scratch, "silver"), os.path.join(scratch, "ckpt")
    for part in (0, 1):
        _land(staged, watched, part)
        start_transaction_ingest(spark, watched, target, ckpt).awaitTermination()
    assert [(r.transaction_id, r.ingest_seq) for r in read_silver_transactions(spark, target).collect()] == [("T1", 3)]


def test_upsert_after_an_empty_first_delivery(spark, scratch):
    import datetime as dt

    target = os.path.join(scratch, "balances")
    rows = spark.createDataFrame([(dt.date(2025, 1, 31), "A1", Decimal("1.00"), 1)], BALANCE_SNAPSHOTS)
    upsert_latest(rows.limit(0), target, ["account_id", "snapshot_date"])
    upsert_latest(rows, target, ["account_id", "snapshot_date"])
    assert read_upserted(spark, target, ["account_id", "ingest_seq"], BALANCE_SNAPSHOTS).collect() == [("A1", 1)]


def test_one_date_is_written_by_many_tasks(spark, scratch):
    import datetime as dt

    rows = spark.range(2000).select(F.lit(dt.date(2025, 1, 31)).alias("snapshot_date"), F.format_string("A%d", "id").alias("account_id"),
                                    F.lit(1).cast("decimal(18,2)").alias("closing_balance"), F.col("id").alias("ingest_seq"))
    target, keys = os.path.join(scratch, "balances"), ["account_id", "snapshot_date"]
    for _ in range(2):
        upsert_latest(rows, target, keys, rows_per_file=200)
        table = spark.read.parquet(target)
        sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
        assert table.count() == 2000 and len(sizes) >= 5 and max(sizes) < 1000


def test_an_earlier_arrival_rewrites_only_its_bucket(spark, scratch):
    # Made-up winners: 400 transactions, then an earlier delivery of one of them.
    target = os.path.join(scratch, "silver")
    merge = apply_batch(target, rows_per_bucket=50)
    batch = lambda ids, seq, first, last: ids.selectExpr(
        "format_string('T%d', id) AS transaction_id",
        f"""struct({seq} AS ingest_seq, {last} AS _batch_time, 'A' AS account_id, '2025-01-01' AS transaction_date,
                   'Credit' AS transaction_type, 'x' AS category, CAST(1 AS DECIMAL(18,2)) AS amount, 'App' AS channel,
                   0 AS is_reversed) AS _w""",
        f"{first} AS _first_seen", f"{last} AS _last_seen")
    merge(batch(spark.range(400), "id + 1000", 1, 1), 0)
    before = set(spark.read.parquet(target).inputFiles())
    merge(batch(spark.range(7, 8), "id", 1, 2), 1)
    after = set(spark.read.parquet(target).inputFiles())
    assert len(before) == 8 and len(before - after) == 1 and len(after - before) == 2
    rows = {r.transaction_id: r.ingest_seq for r in read_silver_transactions(spark, target).collect()}
    assert len(rows) == 400 and rows["T7"] == 7 and rows["T8"] == 1008
