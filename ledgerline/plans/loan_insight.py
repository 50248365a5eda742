"""What lies behind a loan's risk score, what it is likely to cost, and the history to learn defaults from."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import inflow, outflow
from ledgerline.functions.risk import affordability, score_points
from ledgerline.operators.cleaning import clean_transactions, keep_by_order, posted
from ledgerline.operators.lineage import materialize
from ledgerline.plans.bank import MOVEMENT_COLUMNS, Bank
from ledgerline.plans.risk import (LOAN_SNAPSHOTS_CTE, SCORED_SNAPSHOTS_CTE, affordability_sql,
                                   build_scored_loan_snapshots)
from ledgerline.plans.silver import CLEAN_TRANSACTIONS_CTE
from ledgerline.schemas import SCORE, TOTAL

DRIVERS = ("utilisation", "arrears", "missed_payment", "affordability", "vulnerability")
FLOW_DAYS, ARREARS_DAYS = 90, 180


# --- Score explanation -----------------------------------------------------------

def build_risk_score_explanation(bank: Bank) -> DataFrame:
    """The points behind every score, and the driver whose points rose most since the loan's previous snapshot.

    Unscored snapshots get no row, but the one after them has no previous score. The window holds one loan's snapshots.
    """
    spent = affordability(F.coalesce("inflows_to_date", F.lit(0)), F.coalesce("outflows_to_date", F.lit(0)))
    points = score_points("utilisation_ratio", "days_past_due", "missed_payments_12m", spent, "vulnerability_flag")
    scored = build_scored_loan_snapshots(bank).select(
        "loan_id", "snapshot_date", "risk_score", F.struct(*(points[d].alias(d) for d in DRIVERS)).alias("points"))
    by_date = Window.partitionBy("loan_id").orderBy("snapshot_date")
    before = (scored.withColumn("before", F.lag(F.struct("risk_score", "points")).over(by_date))
              .filter("risk_score IS NOT NULL").withColumn("previous_score", F.col("before.risk_score")))
    # Of equal rises the earlier driver wins, so it gets the larger number.
    rises = F.array(*(F.struct((F.col("points")[d] - F.col("before.points")[d]).alias("rise"), F.lit(-n).alias("place"), F.lit(d).alias("driver"))
                      for n, d in enumerate(DRIVERS)))
    most = F.array_max(rises)
    return before.select(
        "loan_id", "snapshot_date", "risk_score", *(F.col("points")[d].alias(f"{d}_points") for d in DRIVERS), "previous_score",
        (F.col("risk_score") - F.col("previous_score")).cast(SCORE).alias("score_change"),
        F.when(F.col("previous_score").isNotNull() & (most["rise"] > 0), most["driver"]).alias("main_driver"))


def risk_score_explanation(spark: SparkSession, root: str) -> DataFrame:
    """The points each driver adds to a loan's score, and the driver behind its rise."""
    return build_risk_score_explanation(Bank(spark, root))


# --- Training table --------------------------------------------------------------

def _recent_flows(bank: Bank, snapshots: DataFrame) -> DataFrame:
    """Each customer's inflows and outflows of the last 90 days at every snapshot date, as known on that day.

    A transaction counts from the day it is both dated and received until it is too old. It enters
    and leaves a running sum on these days; the window holds at most one row per customer and day.
    """
    moves = posted(clean_transactions(bank.raw.transactions, [*MOVEMENT_COLUMNS, "received_at"]))
    known, gone = F.greatest("transaction_date", F.to_date("received_at")), F.date_add("transaction_date", FLOW_DAYS)
    sums = lambda sign: [F.sum(inflow("amount") * sign).alias("paid_in"), F.sum(outflow("amount") * sign).alias("paid_out")]
    counted = moves.filter(F.col("transaction_date").isNotNull() & (known < gone))
    daily = (counted.groupBy("account_id", known.alias("day")).agg(*sums(1))
             .unionByName(counted.groupBy("account_id", gone.alias("day")).agg(*sums(-1)))
             .join(bank.raw.accounts.select("account_id", "customer_id"), "account_id")
             .groupBy("customer_id", "day").agg(F.sum("paid_in").alias("paid_in"), F.sum("paid_out").alias("paid_out")))
    dates = snapshots.select("customer_id", F.col("snapshot_date").alias("day")).distinct().withColumn("wanted", F.lit(True))
    # A day's own movements count, so all rows of a day are summed together.
    so_far = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(TOTAL)
    return (daily.unionByName(dates, allowMissingColumns=True)
            .select("customer_id", F.col("day").alias("snapshot_date"), "wanted", total("paid_in").alias("inflows_90d"),
                    total("paid_out").alias("outflows_90d"))
            .filter("wanted").drop("wanted"))


def build_default_training_set(bank: Bank) -> DataFrame:
    """Labelled loan snapshots with what was known of loan and customer on that day, and nothing later."""
    by_date = Window.partitionBy("loan_id").orderBy("snapshot_date")
    recent = Window.partitionBy("loan_id").orderBy(F.unix_date("snapshot_date")).rangeBetween(1 - ARREARS_DAYS, 0)
    labelled = (bank.loan_snapshots
                .withColumn("previous_utilisation", F.lag("utilisation_ratio").over(by_date))
                .withColumn("worst_dpd_180d", F.max("days_past_due").over(recent))
                .filter("defaulted_next_12m IS NOT NULL"))
    return (labelled.join(_recent_flows(bank, labelled), ["customer_id", "snapshot_date"])
            .select("loan_id", "snapshot_date", "customer_id", "utilisation_ratio", "previous_utilisation", "days_past_due",
                    "worst_dpd_180d", "missed_payments_12m", "inflows_90d", "outflows_90d", "defaulted_next_12m"))


def default_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled loan snapshots with their history up to that day, to train default models on."""
    return build_default_training_set(Bank(spark, root))


# --- Expected exposure at default ---------------------------------------------------

def build_expected_default_exposure(bank: Bank) -> DataFrame:
    """Each loan's newest balance times the default probability of its score.

    The probability never falls as the score rises and fits past outcomes as closely as that allows. Outcomes are
    averaged per score first, so the fit sees at most one row per distinct score.
    """
    scored = materialize(build_scored_loan_snapshots(bank).select(
        "loan_id", "snapshot_date", "outstanding_balance", "risk_score", "defaulted_next_12m"), "scored_snapshots")
    outcomes = (scored.filter("risk_score IS NOT NULL AND defaulted_next_12m IS NOT NULL")
                .groupBy(F.col("risk_score").cast("double").alias("score"))
                .agg(F.avg(F.col("defaulted_next_12m").cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight")))
    latest = keep_by_order(scored, ["loan_id"], ["snapshot_date"], "max")
    if outcomes.isEmpty():
        curve = latest.withColumn("fitted", F.lit(None).cast("double"))
    else:
        model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="fitted").fit(outcomes)
        curve = model.transform(latest.withColumn("score", F.coalesce(F.col("risk_score").cast("double"), F.lit(0.0))))
    probability = F.when(F.col("risk_score").isNotNull(), F.col("fitted"))
    return curve.select("loan_id", "snapshot_date", "outstanding_balance", "risk_score", probability.alias("default_probability"),
                        (F.col("outstanding_balance").cast("double") * probability).alias("expected_default_exposure"))


def expected_default_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How much of each loan's current balance is at risk, by what became of past scores."""
    return build_expected_default_exposure(Bank(spark, root))


# Reference SQL (DuckDB dialect).
RISK_SCORE_EXPLANATION_SQL = f"""
WITH {SCORED_SNAPSHOTS_CTE},
points AS (
  SELECT s.loan_id, s.snapshot_date, s.risk_score, 42 * CAST(s.utilisation_ratio AS DOUBLE) AS u,
         25 * least(CAST(s.days_past_due AS DOUBLE) / 90, 1) AS d, 18 * least(CAST(s.missed_payments_12m AS DOUBLE) / 4, 1) AS m,
         10 * least(({affordability_sql('f.inflows', 'f.outflows')}) / 1.1, 1) AS a, 5 * CAST(s.vulnerability_flag AS DOUBLE) AS v
  FROM scored_snaps s JOIN snap_flows f ON f.loan_id = s.loan_id AND f.snapshot_date = s.snapshot_date
),
pairs AS (
  SELECT *, lag(risk_score) OVER loan AS previous_score, u - lag(u) OVER loan AS du, d - lag(d) OVER loan AS dd,
         m - lag(m) OVER loan AS dm, a - lag(a) OVER loan AS da, v - lag(v) OVER loan AS dv
  FROM points WINDOW loan AS (PARTITION BY loan_id ORDER BY snapshot_date)
)
SELECT loan_id, snapshot_date, risk_score, u AS utilisation_points, d AS arrears_points, m AS missed_payment_points,
       a AS affordability_points, v AS vulnerability_points, previous_score, risk_score - previous_score AS score_change,
       CASE WHEN previous_score IS NULL OR greatest(du, dd, dm, da, dv) <= 0 THEN NULL
            WHEN du = greatest(du, dd, dm, da, dv) THEN 'utilisation' WHEN dd = greatest(dd, dm, da, dv) THEN 'arrears'
            WHEN dm = greatest(dm, da, dv) THEN 'missed_payment' WHEN da >= dv THEN 'affordability' ELSE 'vulnerability' END AS main_driver
FROM pairs WHERE risk_score IS NOT NULL
"""

DEFAULT_TRAINING_SET_SQL = f"""
WITH {CLEAN_TRANSACTIONS_CTE}, {LOAN_SNAPSHOTS_CTE},
known AS (
  SELECT a.customer_id, t.amount, t.transaction_date AS day, CAST(f.received_at AT TIME ZONE 'UTC' AS DATE) AS received
  FROM clean_transactions t JOIN first_rows f ON f.transaction_id = t.transaction_id JOIN accounts a ON a.account_id = t.account_id
  WHERE t.is_reversed = 0 AND t.transaction_date IS NOT NULL
),
flows AS (
  SELECT s.loan_id, s.snapshot_date, coalesce(sum(k.amount) FILTER (WHERE k.amount > 0), 0) AS inflows_90d,
         coalesce(-sum(k.amount) FILTER (WHERE k.amount < 0), 0) AS outflows_90d
  FROM snaps s LEFT JOIN known k ON k.customer_id = s.customer_id AND k.day BETWEEN s.snapshot_date - 89 AND s.snapshot_date
       AND k.received <= s.snapshot_date
  GROUP BY ALL
),
history AS (
  SELECT *, lag(utilisation_ratio) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS previous_utilisation,
         max(days_past_due) OVER (PARTITION BY loan_id ORDER BY snapshot_date RANGE BETWEEN INTERVAL 179 DAYS PRECEDING AND CURRENT ROW)
           AS worst_dpd_180d
  FROM snaps
)
SELECT h.loan_id, h.snapshot_date, h.customer_id, h.utilisation_ratio, h.previous_utilisation, h.days_past_due, h.worst_dpd_180d,
       h.missed_payments_12m, f.inflows_90d, f.outflows_90d, h.defaulted_next_12m
FROM history h JOIN flows f ON f.loan_id = h.loan_id AND f.snapshot_date = h.snapshot_date
WHERE h.defaulted_next_12m IS NOT NULL
"""
