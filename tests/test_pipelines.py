"""Gated publishing, Bronze idempotence, catalog publishing and sink round trips."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from ledgerline.operators.lineage import materialize, temporary_tables
from ledgerline.plans.bank import Bank
from ledgerline.plans.ledger import balance_reconciliation
from ledgerline.plans.pipelines import (bronze_ingest, gold_build, land_bronze,
                                        read_bronze, run_gold, run_silver)
from ledgerline.plans.quality import data_quality_report, warehouse_validation_checks
from ledgerline.plans.risk import customer_risk_ranking, executive_risk_mi
from ledgerline.schemas import CUSTOMERS, RAW_TABLES
from ledgerline.session import output_dir
from ledgerline.sources import files, runs
from ledgerline.sources.raw import EXTRACTS, load_csv_extracts
from tests.builders import account, customer, money, tx, write_bank
from tests.conftest import data_root

def _root():
    return os.path.join(data_root(), "sf0.001")


def test_failed_gate_publishes_nothing(spark, scratch):
    gates, folder = run_silver(spark, _root(), scratch, expected_customers=-1)
    assert folder is None
    assert {r.gate: r.passed for r in gates.collect()}["valid_customer_count"] is False
    assert runs.published_runs(spark, scratch) == []


def test_passing_gates_publish_five_tables(spark, scratch):
    # Made-up bank whose balances reconcile, so every gate passes.
    write_bank(spark, scratch, customers=[customer("C1"), customer("C2")],
               accounts=[account("A1", "C1", 100), account("A2", "C2", 10)],
               transactions=[tx("T1", "A1", "2025-01-02", 5, 1), tx("T1", "A1", "2025-01-02", 5, 2)],
               balances=[{"snapshot_date": dt.date(2025, 1, 31), "account_id": a, "closing_balance": money(c),
                          "ingest_seq": i} for i, (a, c) in enumerate([("A1", 105), ("A2", 10)])])
    out = os.path.join(scratch, "out")
    gates, folder = run_silver(spark, scratch, out, expected_customers=2)
    assert {r.gate: (r.observed, r.passed) for r in gates.collect()} == {
        "valid_customer_count": (2, True), "unique_transaction_ids": (0, True), "reconciliation_failures": (0, True)}
    assert runs.latest_published(spark, out) == folder
    for name in ("dim_customer", "dim_account", "fact_transaction", "fact_balance_snapshot", "balance_reconciliation"):
        assert spark.read.parquet(f"{folder}/{name}").count() > 0


def test_gold_run_publishes_together_and_failure_keeps_previous(spark, scratch):
    when = dt.datetime(2026, 7, 1, 6, 0, 0)
    counts, folder = run_gold(spark, _root(), scratch, seed=42, run_time=when)
    table_counts = dict((r.table_name, r.rows) for r in counts.collect())
    assert len(table_counts) == 8 and table_counts["dim_date"] == 730
    report = spark.read.json(f"{folder}/data_quality_report").first()
    assert report.seed == 42 and report.clean_transaction_rows == table_counts["fact_transaction"]
    measured = data_quality_report(spark, _root(), seed=42, run_time=when, path=os.path.join(scratch, "measured")).first()
    assert report.asDict().keys() == measured.asDict().keys()
    assert report.missing_categories_imputed == measured.missing_categories_imputed > 0
    raw = {"dim_customer": "customers", "dim_account": "accounts", "fact_loan_snapshot": "loans",
           "fact_balance_snapshot": "balance_snapshots", "fact_transaction": "account_transactions"}
    for table, source in raw.items():
        assert spark.read.parquet(f"{folder}/{table}").columns == [f.name for f in RAW_TABLES[source]], table
    missing = os.path.join(scratch, "no-such-input")
    try:
        run_gold(spark, missing, scratch)
    except Exception:
        pass
    assert runs.latest_published(spark, scratch) == folder


def test_bronze_rerun_replaces_only_its_batch(spark, scratch):
    source = os.path.join(_root(), "account_transactions.parquet")
    bronze = os.path.join(scratch, "bronze")
    first = land_bronze(spark, source, bronze, "b1").count()
    land_bronze(spark, source, bronze, "b1")
    land_bronze(spark, source, bronze, "b2")
    per_batch = {r.batch_id: r["count"] for r in spark.read.parquet(bronze).groupBy("batch_id").count().collect()}
    raw = spark.read.parquet(source).count()
    assert first == raw and per_batch == {"b1": raw, "b2": raw}
    rows = spark.read.parquet(bronze).filter("batch_id = 'b1'")
    assert rows.agg(F.min("source_row"), F.max("source_row")).first() == (1, raw)


def test_cashflow_view_covers_any_date(spark):
    from ledgerline.plans.pipelines import view_sql

    # Made-up rows: one customer given twice in the source, paid after the calendar's last day.
    spark.sql("CREATE DATABASE IF NOT EXISTS views_late")
    spark.createDataFrame([(1, 1)], "account_key int, customer_key int").write.mode("overwrite").saveAsTable("views_late.dim_account")
    spark.createDataFrame([(1, "C1", 2)], "customer_key int, customer_id string, source_rows long") \
        .write.mode("overwrite").saveAsTable("views_late.dim_customer")
    spark.createDataFrame([(1, 20270105, Decimal("10.00"), 0)], "account_key int, date_key int, amount decimal(18,2), is_reversed int") \
        .write.mode("overwrite").saveAsTable("views_late.fact_transaction")
    row = spark.sql(view_sql("views_late")["customer_monthly_cashflow"]).first()
    assert (row.year_month, row.inflows, row.outflows) == ("2027-01", Decimal("20.00"), Decimal("0.00"))


def test_an_empty_rerun_empties_its_bronze_batch(spark, scratch):
    source = os.path.join(_root(), "account_transactions.parquet")
    empty, bronze = os.path.join(scratch, "empty"), os.path.join(scratch, "bronze")
    spark.read.parquet(source).limit(0).write.parquet(empty)
    landed = land_bronze(spark, source, bronze, "b1").count()
    land_bronze(spark, source, bronze, "b2")
    assert land_bronze(spark, empty, bronze, "b1").count() == 0
    assert read_bronze(spark, bronze).count() == landed


def test_default_output_outlives_the_session(spark):
    bronze_ingest(spark, _root(), "kept")
    context = spark.sparkContext
    context.setCheckpointDir(output_dir(spark))  # what a second session with the same setting does
    assert read_bronze(spark, f"{output_dir(spark)}/bronze/account_transactions").filter("batch_id = 'kept'").count() > 0


def test_temporary_tables_are_removed_with_their_block(spark):
    kept = materialize(spark.range(3), "kept")
    with temporary_tables(spark):
        inside = materialize(spark.range(5), "inside")
        path = inside.inputFiles()[0]
        assert inside.count() == 5 and runs.exists(spark, path)
    assert not runs.exists(spark, path) and kept.count() == 3


def test_csv_columns_are_found_by_name(spark, scratch):
    path = os.path.join(scratch, "access.csv")
    with open(path, "w") as file:
        file.write("region,user_name\nNorth,ann\n")
    schema = "user_name string, region string"
    typed = spark.createDataFrame([], schema).schema
    assert files.read_csv(spark, path, typed).collect() == [("ann", "North")]
    with pytest.raises(ValueError, match="limit_eur"):
        files.read_csv(spark, path, spark.createDataFrame([], schema + ", limit_eur int").schema)


def test_csv_text_survives_quotes_backslashes_and_line_breaks(spark, scratch):
    rng = random.Random(1)
    texts = ["say \"hi\"", "a\nb", "a\r\nb\r", "back\\", "\\\"", ",", " outer ", "\"", "#x", "é;'"]
    texts += ["".join(rng.choice("a\",\\\n\r\t é'") for _ in range(rng.randint(1, 8))) for _ in range(500)]
    rows = spark.createDataFrame([*enumerate(texts), (-1, ""), (-2, None)], "i int, text string")
    path = os.path.join(scratch, "texts")
    files.write_csv(rows.repartition(3), path)
    want = dict(enumerate(texts)) | {-1: None, -2: None}
    assert {r.i: r.text for r in files.read_csv(spark, path, rows.schema).collect()} == want
    assert {r.i: r.text for r in files.read_csv(spark, path).collect()} == want


def test_csv_files_are_limited_in_rows(spark, scratch):
    path = os.path.join(scratch, "numbers")
    files.write_csv(spark.range(10).coalesce(1), path, rows_per_file=4)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 3
    assert sorted(int(r.id) for r in files.read_csv(spark, path).collect()) == list(range(10))


def test_csv_extracts_load_by_header_or_not_at_all(spark, scratch):
    stamp = dt.datetime(2025, 3, 30, 1, 30, 0, 123456)
    delivered = os.path.join(scratch, "delivered")
    for name in EXTRACTS:
        table = spark.createDataFrame([], RAW_TABLES[name])
        if name == "account_transactions":
            # Made-up transaction with a line break in its category.
            table = spark.createDataFrame([("T1", "A1", "n/a", "Debit", "a\n\"b\"", Decimal("-1.10"), None, "  ", 0, stamp, 2 ** 40)] * 2, table.schema)
        files.write_csv(table.select(F.lit("x,y").alias("note"), *reversed(table.columns)), os.path.join(delivered, f"{name}.csv"))
    loaded = load_csv_extracts(spark, delivered, os.path.join(scratch, "loaded"))
    assert {name: frame.schema for name, frame in loaded.items()} == {name: RAW_TABLES[name] for name in EXTRACTS}
    row = loaded["account_transactions"].first()
    assert loaded["account_transactions"].count() == 2
    assert (row.category, row.amount, row.channel, row.received_at, row.ingest_seq) == ("a\n\"b\"", Decimal("-1.10"), "  ", stamp, 2 ** 40)
    files.write_csv(spark.createDataFrame([("L1",)], "loan_id string"), os.path.join(delivered, "loans.csv"), mode="overwrite")
    with pytest.raises(ValueError, match="credit_limit"):
        load_csv_extracts(spark, delivered, os.path.join(scratch, "again"))
    assert not os.path.exists(os.path.join(scratch, "again"))


def test_gold_calendar_bounds(spark, scratch):
    counts = {r.table_name: r.rows for r in gold_build(spark, _root(), scratch, first_day=dt.date(2025, 1, 30), last_day=dt.date(2025, 2, 2)).collect()}
    assert counts["dim_date"] == 4


def test_csv_and_json_round_trips(spark, scratch):
    customers = spark.read.schema(CUSTOMERS).parquet(os.path.join(_root(), "customers.parquet"))
    path = os.path.join(scratch, "customers_csv")
    files.write_csv(customers, path)
    back = files.read_csv(spark, path, CUSTOMERS)
    assert back.schema == CUSTOMERS
    # CSV cannot tell an empty string from NULL; compare with both mapped to NULL.
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in customers.dtypes]
    assert customers.select(blank_to_null).exceptAll(back.select(blank_to_null)).count() == 0
    report = spark.createDataFrame([(1, "x")], "a int, b string")
    files.write_json_report(report, os.path.join(scratch, "report"))
    assert spark.read.json(os.path.join(scratch, "report")).first().asDict() == {"a": 1, "b": "x"}


def test_csv_extracts_give_the_same_silver_run(spark, scratch):
    csv_root = os.path.join(scratch, "csv")
    for table, schema in RAW_TABLES.items():
        frame = spark.read.schema(schema).parquet(os.path.join(_root(), f"{table}.parquet"))
        files.write_csv(frame.coalesce(1), os.path.join(csv_root, f"{table}.csv"))
    from_parquet, _ = run_silver(spark, _root(), os.path.join(scratch, "p"))
    from_csv, _ = run_silver(spark, csv_root, os.path.join(scratch, "c"), fmt="csv")
    assert sorted(from_parquet.collect()) == sorted(from_csv.collect())


def test_executive_brief_has_no_names_and_a_totals_line(spark, scratch):
    from ledgerline.plans.reports import executive_risk_brief
    from ledgerline.plans.risk import build_customer_risk_profile

    returned = executive_risk_brief(spark, _root(), scratch)
    written = runs.latest_published(spark, scratch)
    brief = spark.read.option("header", True).csv(f"{written}/brief")
    assert brief.columns == returned.columns
    assert "full_name" not in brief.columns and "annual_income" not in brief.columns
    totals = spark.read.option("header", True).csv(f"{written}/totals").first()
    flagged = build_customer_risk_profile(Bank(spark, _root())).filter("top_5pct_flag = 1")
    assert int(totals.rows) == flagged.count() == brief.count()
    assert float(totals.outstanding_balance) == float(flagged.agg(F.sum("outstanding_balance")).first()[0])


def test_parquet_tables_round_trip_and_refuse_to_overwrite(spark, scratch):
    frames = {"a": spark.createDataFrame([(1, "x"), (2, None)], "k int, v string"),
              "b": spark.createDataFrame([(dt.date(2025, 1, 31),)], "d date")}
    paths = files.write_parquet_tables(frames, scratch)
    for name, frame in frames.items():
        back = spark.read.parquet(paths[name])
        assert back.schema == frame.schema and sorted(back.collect()) == sorted(frame.collect())
    with pytest.raises(Exception, match="(?i)already exists"):
        files.write_parquet_tables(frames, scratch)


def test_bronze_records_the_plain_source_path(spark, scratch):
    source = os.path.join(_root(), "account_transactions.parquet")
    rows = land_bronze(spark, source, os.path.join(scratch, "bronze"), "b1")
    assert {r.source_file for r in rows.select("source_file").distinct().collect()} == {source}
