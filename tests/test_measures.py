"""Sliced measures add up to the unsliced ones and slicers intersect."""

import os

from pyspark.sql import functions as F

from ledgerline.plans.bank import Bank
from ledgerline.plans.measures import cashflow_by, risk_measures_by
from ledgerline.plans.risk import build_customer_risk_profile, build_score_stability
from tests.conftest import data_root


def test_risk_measures_by_region_add_up(spark):
    bank = Bank(spark, os.path.join(data_root(), "odd"))
    profile = build_customer_risk_profile(bank)
    total = risk_measures_by(bank, profile).first()
    by_region = risk_measures_by(bank, profile, by=["region"]).collect()
    assert sum(r.total_exposure or 0 for r in by_region) == total.total_exposure
    assert sum(r.high_risk_customers for r in by_region) >= total.high_risk_customers
    north = risk_measures_by(bank, profile, by=["segment"], where=F.col("region") == "North").collect()
    assert sum(r.total_exposure or 0 for r in north) == \
        profile.filter(F.col("region") == "North").agg(F.sum("outstanding_balance")).first()[0]


def test_cashflow_slices_add_up_to_months(spark):
    bank = Bank(spark, os.path.join(data_root(), "sf0.001"))
    # A condition on a customer column that holds for every customer: the rows that slicing can reach.
    any_customer = F.coalesce(F.col("region"), F.lit("")).isNotNull()
    months = {r.year_month: r.net_cashflow for r in cashflow_by(bank, ["year_month"], where=any_customer).collect()}
    sliced = cashflow_by(bank, ["year_month", "region", "segment"]).groupBy("year_month") \
        .agg(F.sum("net_cashflow").alias("n")).collect()
    assert {r.year_month: r.n for r in sliced} == months


def test_customers_without_a_region_are_one_slice(spark):
    bank = Bank(spark, os.path.join(data_root(), "odd"))
    rows = risk_measures_by(bank, build_customer_risk_profile(bank), ["region"]).filter("region IS NULL").collect()
    assert len(rows) == 1 and rows[0].total_customers > 0 and rows[0].total_exposure is not None


def test_a_month_filter_keeps_the_months_totals(spark):
    bank = Bank(spark, os.path.join(data_root(), "odd"))
    one = cashflow_by(bank, where=F.col("year_month") == "2025-03").collect()
    assert one == cashflow_by(bank).filter("year_month = '2025-03'").collect()


def test_stability_raises_only_true_zero_shares(spark):
    # Made-up bands: one loan in 20,000 in the second month, none in the first.
    import datetime as dt
    import math

    months = [(dt.date(2025, 1, 31), 1, 20_000), (dt.date(2025, 2, 28), 1, 19_999), (dt.date(2025, 2, 28), 2, 1)]
    rows = spark.createDataFrame(months, "snapshot_date date, risk_band_key int, n int") \
        .selectExpr("snapshot_date", "risk_band_key", "explode(sequence(1, n)) AS i")
    psi = build_score_stability(rows).first().psi
    share = 1 / 20_000
    want = (1 - share - 1) * math.log(1 - share) + (share - 0.0001) * math.log(share / 0.0001)
    assert abs(psi - want) < 1e-12
