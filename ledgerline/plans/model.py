"""Default-probability model: the statistically trained successor to the rule score.

Trained with Spark ML on labelled loan snapshots up to a cut-off date and applied to
every snapshot. Features are only values known at the snapshot date: the loan's
drivers and their recent change, the customer's flows up to that date and
customer attributes other than region and segment (which are never used).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.risk import affordability
from ledgerline.operators.lineage import materialize
from ledgerline.plans.bank import Bank
from ledgerline.plans.risk import score_snapshots

TRAIN_CUTOFF = dt.date(2025, 3, 31)
LABEL = "defaulted_next_12m"

FEATURES = ["utilisation", "dpd", "dpd_missing", "missed", "balance", "credit_limit", "balance_to_limit",
            "inflows_to_date", "outflows_to_date", "affordability", "rule_score", "income", "tenure", "vulnerable",
            "age", "age_missing", "d_utilisation_3", "d_dpd_3", "d_missed_3", "months_on_book"]


def build_model_features(bank: Bank) -> DataFrame:
    """One row per (loan, date) from the last delivery, with its label and features."""
    scored = score_snapshots(bank, bank.loan_snapshots)
    customers = bank.customers.select("customer_id", "annual_income", "tenure_months", "birth_year")
    rows = scored.join(customers, "customer_id", "left")
    # Per-loan history is bounded by the number of snapshot dates.
    by_loan = Window.partitionBy("loan_id").orderBy("snapshot_date")
    util = F.col("utilisation_ratio").cast("double")
    dpd = F.col("days_past_due").cast("double")
    missed = F.col("missed_payments_12m").cast("double")
    age = (F.year("snapshot_date") - F.col("birth_year")).cast("double")
    return rows.select(
        "loan_id", "snapshot_date", F.col(LABEL).cast("double").alias("label"),
        F.coalesce(util, F.lit(0.0)).alias("utilisation"),
        F.coalesce(dpd, F.lit(0.0)).alias("dpd"), dpd.isNull().cast("double").alias("dpd_missing"),
        F.coalesce(missed, F.lit(0.0)).alias("missed"),
        F.col("outstanding_balance").cast("double").alias("balance"),
        F.col("credit_limit").cast("double").alias("credit_limit"),
        F.coalesce(F.try_divide(F.col("outstanding_balance").cast("double"), F.col("credit_limit").cast("double")),
                   F.lit(0.0)).alias("balance_to_limit"),
        F.coalesce(F.col("inflows_to_date").cast("double"), F.lit(0.0)).alias("inflows_to_date"),
        F.coalesce(F.col("outflows_to_date").cast("double"), F.lit(0.0)).alias("outflows_to_date"),
        affordability(F.coalesce("inflows_to_date", F.lit(0)), F.coalesce("outflows_to_date", F.lit(0)))
        .alias("affordability"),
        F.coalesce(F.col("risk_score").cast("double"), F.lit(-1.0)).alias("rule_score"),
        F.coalesce(F.col("annual_income").cast("double"), F.lit(0.0)).alias("income"),
        F.coalesce(F.col("tenure_months").cast("double"), F.lit(0.0)).alias("tenure"),
        F.coalesce(F.col("vulnerability_flag").cast("double"), F.lit(0.0)).alias("vulnerable"),
        F.coalesce(age, F.lit(0.0)).alias("age"), age.isNull().cast("double").alias("age_missing"),
        F.coalesce(util - F.lag(util, 3).over(by_loan), F.lit(0.0)).alias("d_utilisation_3"),
        F.coalesce(dpd - F.lag(dpd, 3).over(by_loan), F.lit(0.0)).alias("d_dpd_3"),
        F.coalesce(missed - F.lag(missed, 3).over(by_loan), F.lit(0.0)).alias("d_missed_3"),
        F.row_number().over(by_loan).cast("double").alias("months_on_book"))


def train_default_model(features: DataFrame, cutoff: dt.date = TRAIN_CUTOFF, max_iter: int = 10, depth: int = 5,
                        seed: int = 7):
    """Fit gradient-boosted trees on labelled rows dated on or before ``cutoff``."""
    train = features.filter(F.col("label").isNotNull() & (F.col("snapshot_date") <= F.lit(cutoff)))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=depth, seed=seed,
                          stepSize=0.1, subsamplingRate=0.8)
    return Pipeline(stages=[assembler, model]).fit(train)


def score_default_model(model, features: DataFrame) -> DataFrame:
    """Probability of default for every row, clipped to [0, 1]."""
    scored = model.transform(features)
    p = vector_to_array("probability")[1]
    return scored.select("loan_id", "snapshot_date",
                         F.least(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
                         .alias("default_probability"))


def out_of_time_auc(features: DataFrame, scored: DataFrame, cutoff: dt.date = TRAIN_CUTOFF) -> float | None:
    """Area under the ROC curve on labelled rows after the cut-off (None without both classes)."""
    test = (features.filter(F.col("label").isNotNull() & (F.col("snapshot_date") > F.lit(cutoff)))
            .select("loan_id", "snapshot_date", "label")
            .join(scored, ["loan_id", "snapshot_date"]))
    classes = test.agg(F.count_distinct("label")).first()[0]
    if classes < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="default_probability", labelCol="label",
                                         metricName="areaUnderROC").evaluate(test)


def score_by_default_model(features: DataFrame, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """Train on the labelled rows of ``features`` up to the cut-off and score every row.

    When the training window holds fewer than two label classes no model can be
    fitted; every row then gets the observed training default rate (0 without
    labelled rows), which keeps the output complete and in range.
    """
    train = features.filter(F.col("label").isNotNull() & (F.col("snapshot_date") <= F.lit(cutoff)))
    stats = train.agg(F.count_distinct("label").alias("classes"), F.avg("label").alias("rate")).first()
    if stats["classes"] < 2:
        rate = float(stats["rate"] or 0.0)
        return features.select("loan_id", "snapshot_date", F.lit(rate).alias("default_probability"))
    return score_default_model(train_default_model(features, cutoff), features)


def default_risk_model(spark: SparkSession, root: str, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """Train on labelled snapshots up to the cut-off and score every (loan, date)."""
    return score_by_default_model(materialize(build_model_features(Bank(spark, root)), "model_features"), cutoff)
