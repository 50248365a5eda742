"""Cleaning rules on hand-built rows."""

import datetime as dt

from ledgerline.functions.columns import impute_blank, parse_iso_date
from ledgerline.operators.cleaning import first_arrival, reject_blank_keys
from ledgerline.plans import silver
from ledgerline.sources.runs import latest_published
from tests.builders import tx, write_bank


def test_blank_keys_are_null_empty_or_spaces_only(spark):
    ids = ["C1", " C2 ", "", "  ", None, "\t"]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    kept = sorted(r[0] for r in reject_blank_keys(df, "customer_id").collect())
    assert kept == sorted(["C1", " C2 ", "\t"])


def test_category_imputation_is_idempotent_and_keeps_case(spark):
    df = spark.createDataFrame([(" Bills ",), ("",), ("  ",), (None,), ("utilities",)], "c string")
    once = df.select(impute_blank("c").alias("c"))
    twice = once.select(impute_blank("c").alias("c"))
    assert [r[0] for r in once.collect()] == ["Bills", "Unclassified", "Unclassified", "Unclassified", "utilities"]
    assert once.collect() == twice.collect()


def test_iso_dates_only(spark):
    texts = ["2025-02-28", "2025-02-30", "31/01/2025", "20250412", "n/a", "", None, "2025-2-3", " 2025-02-28"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert got == [dt.date(2025, 2, 28)] + [None] * (len(texts) - 1)


def test_first_arrival_keeps_smallest_seq_and_counts_copies(spark):
    rows = [("T1", 10.0, 1), ("T1", 99.0, 2), ("T2", 5.0, 7), ("T2", 5.0, 7), ("T3", 1.0, 3)]
    df = spark.createDataFrame(rows, "transaction_id string, amount double, ingest_seq long")
    got = {r.transaction_id: (r.amount, r.n) for r in first_arrival(df, count_name="n").collect()}
    assert got == {"T1": (10.0, 2), "T2": (5.0, 2), "T3": (1.0, 1)}


def test_first_arrival_sorts_no_rows_before_the_shuffle(spark, capsys):
    first_arrival(spark.createDataFrame([("T1", 1, "x")], "transaction_id string, ingest_seq long, note string")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex("Aggregate")


def test_clean_transactions_and_dedup_job(spark, scratch):
    # Made-up extract: a correction delivered later, an exact copy, blank and lower-case categories.
    rows = [tx("T1", "A1", "2025-01-05", 10, 1, " Bills "), tx("T1", "A1", "2025-01-05", 99, 5, "Bills"),
            tx("T2", "A1", "bad", -3, 2, None), tx("T2", "A1", "bad", -3, 2, None),
            tx("T3", "A1", "2025-01-06", -4, 3, "utilities")]
    write_bank(spark, scratch, transactions=rows)
    clean = {r.transaction_id: r for r in silver.clean_transactions(spark, scratch).collect()}
    assert clean["T1"].amount == 10 and clean["T1"].category == "Bills"
    assert clean["T2"].transaction_date is None and clean["T2"].category == "Unclassified"
    assert clean["T3"].category == "utilities"
    dedup = {r.transaction_id: r.copies_removed for r in silver.transaction_dedup(spark, scratch).collect()}
    assert dedup == {"T1": 1, "T2": 1, "T3": 0}
    assert sum(dedup.values()) + len(dedup) == len(rows)


def test_schema_enforcement_lists_every_reason_in_order(spark, scratch):
    bad = tx(" ", None, "2025-13-01", 1, 1, ttype="credit")
    bad["amount"] = None
    bad["is_reversed"] = 2
    good = tx("T2", "A1", "2025-01-01", 1, 2)
    sign_mismatch = tx("T3", "A1", "2025-01-01", -5, 3, ttype="Credit")
    write_bank(spark, scratch, transactions=[bad, good, sign_mismatch])
    rejected = silver.schema_enforcement(spark, scratch, f"{scratch}/out").collect()
    assert len(rejected) == 1
    assert rejected[0].reasons == ["blank_transaction_id", "blank_account_id", "bad_date", "null_amount", "bad_type",
                                   "bad_reversed_flag"]
    written = latest_published(spark, f"{scratch}/out")
    quarantined = spark.read.parquet(f"{written}/quarantine")
    assert "reasons" in quarantined.columns and "received_at" in quarantined.columns
    valid = spark.read.parquet(f"{written}/silver")
    assert (valid.count(), quarantined.count()) == (2, 1)
    assert valid.schema["transaction_date"].dataType.typeName() == "date"
