"""Distributed ranks equal Spark's single-partition window functions."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import with_surrogate_key
from ledgerline.operators.ranking import dense_rank, ntile_from_rank, ordinal_rank, with_row_count
from ledgerline.plans.risk import rank_with_top_flag


def test_dense_and_ordinal_ranks_of_hand_case(spark):
    df = spark.createDataFrame([("a", 90.0, 100.0), ("b", 90.0, 200.0), ("c", 80.0, 300.0)],
                               "id string, risk_score double, balance double")
    dense = {r.id: r.dr for r in dense_rank(df, "risk_score", name="dr").collect()}
    ordinal = {r.id: r.r for r in ordinal_rank(df, [F.col("risk_score").desc(), F.col("balance").desc()], "r").collect()}
    assert dense == {"a": 1, "b": 1, "c": 2}
    assert ordinal == {"a": 2, "b": 1, "c": 3}


@pytest.mark.parametrize("n,flagged", [(5, 1), (21, 2), (150, 8), (1000, 50)])
def test_top_fraction_and_first_ventile_sizes(spark, n, flagged):
    rows = [(f"L{i:05d}", float(i % 37), float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, "loan_id string, risk_score double, outstanding_balance double")
    order = [F.col("risk_score").desc(), F.col("outstanding_balance").desc(), F.col("loan_id").asc()]
    ranked = rank_with_top_flag(df, order[1:])
    assert ranked.filter("top_5pct_flag = 1").count() == flagged
    ventiles = with_row_count(ordinal_rank(df, order, "r"), "t").withColumn("v", ntile_from_rank("r", "t", 20))
    assert ventiles.filter("v = 1").count() == flagged


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(min_value=1, max_value=120), parts=st.integers(min_value=1, max_value=9),
       distinct=st.integers(min_value=1, max_value=12))
def test_ranks_match_builtin_windows(spark, n, parts, distinct):
    rnd = random.Random(n * 31 + parts)
    rows = [(i, float(rnd.randrange(distinct)), float(rnd.randrange(5))) for i in range(n)]
    df = spark.createDataFrame(rows, "id int, score double, bal double").repartition(parts)
    order = [F.col("score").desc(), F.col("bal").desc(), F.col("id").asc()]
    w = Window.orderBy(*order)
    want = {r.id: (r.rn, r.dr, r.nt) for r in df.select(
        "id", F.row_number().over(w).alias("rn"), F.dense_rank().over(Window.orderBy(F.col("score").desc())).alias("dr"),
        F.ntile(20).over(w).alias("nt")).collect()}
    ranked = with_row_count(ordinal_rank(dense_rank(df, "score", name="dr"), order, "rn", partitions=parts), "t")
    got = {r.id: (r.rn, r.dr, r.nt) for r in ranked.withColumn("nt", ntile_from_rank("rn", "t", 20)).collect()}
    assert got == want


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    ids = [f"C{i:04d}" for i in range(200)]
    random.Random(3).shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    a = {r.customer_id: r.k for r in with_surrogate_key(df.repartition(7), ["customer_id"], "k").collect()}
    b = {r.customer_id: r.k for r in with_surrogate_key(df.coalesce(1), ["customer_id"], "k").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 201))
    assert a["C0000"] == 1 and a["C0199"] == 200


def test_bounded_decimal_scores_use_the_broadcast_path(spark):
    from decimal import Decimal

    from ledgerline.operators.ranking import value_domain

    rows = [(i, Decimal(str(round((i * 37 % 50) / 2, 1)))) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, score decimal(5,1)")
    assert value_domain(df, "score") == 199_999 and value_domain(df, "id") is None
    got = dense_rank(df, "score", name="dr", max_distinct=199_999)
    want = df.select("id", F.dense_rank().over(Window.orderBy(F.col("score").desc())).alias("dr"))
    assert sorted(got.select("id", "dr").collect()) == sorted(want.collect())
