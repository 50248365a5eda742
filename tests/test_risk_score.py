"""Hand-computed risk scores, bands and actions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.risk import affordability, affordability_ratio, recommended_action, risk_band, risk_score

CASES = [
    # utilisation, dpd, missed, inflows, outflows, vulnerable, score, band
    (0.03, 0, 0, 1000, 0, 0, "1.3", "Low"),
    (0.95, 0, 0, 1000, 0, 0, "39.9", "Low"),
    (0.9515, 0, 0, 1000, 0, 0, "40.0", "Medium"),
    (0.5, 45, 2, 1000, 550, 0, "47.5", "Medium"),
    (1.0, 0, 4, 1000, 0, 0, "60.0", "High"),
    (1.0, 0, 4, 1000, 2000, 1, "75.0", "Critical"),
    (0.99, 120, 5, 1000, 2000, 1, "99.6", "Critical"),
    (1.5, 90, 4, 1000, 0, 0, "100.0", "Critical"),
    (0.5, 0, 0, 0, 50, 0, "31.0", "Low"),
    (0.5, None, 0, 1000, 0, 0, None, None),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(Decimal(str(u)), d, m, Decimal(i), Decimal(o), v) for u, d, m, i, o, v, _, _ in CASES]
    df = spark.createDataFrame(rows, "u decimal(9,4), d int, m int, i decimal(18,2), o decimal(18,2), v int")
    score = risk_score("u", "d", "m", affordability("i", "o"), "v")
    out = df.withColumn("score", score).withColumn("band", risk_band("score"))
    return out.withColumn("action", recommended_action("band")).collect()


def test_scores_and_bands(scored):
    for row, case in zip(scored, CASES):
        want_score, want_band = case[6], case[7]
        assert (None if row.score is None else str(row.score)) == want_score, case
        assert row.band == want_band, case


def test_actions_follow_bands(scored):
    actions = {"Low": "Maintain and monitor", "Medium": "Digital budgeting nudge",
               "High": "Proactive affordability contact", "Critical": "Specialist support and arrears review"}
    for row in scored:
        assert row.action == (actions[row.band] if row.band else None)


def test_affordability_ratio_rounds_half_up_and_floors_denominator(spark):
    df = spark.createDataFrame([(Decimal("3.00"), Decimal("1.00")), (Decimal("0.00"), Decimal("50.00")),
                                (Decimal("8.00"), Decimal("1.00"))], "i decimal(18,2), o decimal(18,2)")
    got = [r[0] for r in df.select(affordability_ratio("i", "o")).collect()]
    assert got == [Decimal("0.3333"), Decimal("50.0000"), Decimal("0.1250")]


def test_null_driver_never_scores_full_points(spark):
    df = spark.createDataFrame([(None, 0, 0, 0)], "u decimal(9,4), d int, m int, v int")
    assert df.select(risk_score("u", "d", "m", F.lit(0.0), "v")).first()[0] is None
