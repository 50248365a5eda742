"""What became of loans and accounts, and how well the scores foresaw it: vintage curves, churn
signals, the comparison of two scores, and error rates per customer group."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_index, year_month
from ledgerline.operators.lineage import materialize
from ledgerline.operators.ranking import ordinal_rank
from ledgerline.plans.bank import Bank
from ledgerline.plans.model import TRAIN_CUTOFF, build_model_features, score_by_default_model
from ledgerline.plans.risk import LOAN_SNAPSHOTS_CTE, SCORED_SNAPSHOTS_CTE, TOP_FRACTION, build_scored_loan_snapshots

ARREARS_DAYS = 30
LEFT_STATUSES = ("Dormant", "Closed")
GROUP_ATTRIBUTES = ("region", "segment", "vulnerability_flag")
HIGH_BAND_KEY = 3


# --- Vintage curves ------------------------------------------------------------

def build_arrears_vintage_curves(bank: Bank) -> DataFrame:
    """Share of each cohort's loans ever 30 or more days past due, by months on book.

    A loan counts from its first month in arrears on, so each loan is reduced to two months, its first
    snapshot and its first arrears, and the triangle is cumulated over the few (cohort, month) sums. Months
    run to the newest snapshot of the table, for all cohorts alike.
    """
    month = month_index("snapshot_date")
    late = F.col("days_past_due") >= ARREARS_DAYS
    loans = bank.loan_snapshots.groupBy("loan_id").agg(
        F.min(month).alias("first"), F.min(F.when(late, month)).alias("first_late"), F.max(month).alias("last"))
    sizes = loans.groupBy("first").agg(F.count(F.lit(1)).alias("loans"), F.max("last").alias("last"))
    newest = sizes.withColumn("newest", F.max("last").over(Window.partitionBy()))
    grid = newest.select("first", "loans", F.explode(F.sequence(F.lit(0), F.col("newest") - F.col("first"))).alias("months_on_book"))
    turned = (loans.filter("first_late IS NOT NULL").groupBy("first", (F.col("first_late") - F.col("first")).alias("months_on_book"))
              .agg(F.count(F.lit(1)).alias("turned")))
    so_far = Window.partitionBy("first").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    ever = F.coalesce(F.sum("turned").over(so_far), F.lit(0)).cast("long")
    return (grid.join(turned, ["first", "months_on_book"], "left").withColumn("ever_30_plus_dpd", ever)
            .select(year_month(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))).alias("cohort"),
                    F.col("months_on_book").cast("int").alias("months_on_book"), F.col("loans").cast("long").alias("loans"),
                    "ever_30_plus_dpd", (F.col("ever_30_plus_dpd") / F.col("loans")).alias("share")))


def arrears_vintage_curves(spark: SparkSession, root: str) -> DataFrame:
    """Share of loans ever in arrears per starting month, by months since then."""
    return build_arrears_vintage_curves(Bank(spark, root))


# --- Churn signals -------------------------------------------------------------

def build_account_churn_signals(bank: Bank, min_falling: int = 3) -> DataFrame:
    """Accounts that turned Dormant or Closed after at least ``min_falling`` balances in a row had fallen.

    Every balance carries the length of the run of falls that ends with it and the balance from which the
    run fell; a missing balance ends a run. A change of status takes them from the last balance dated before it.
    The windows hold one account's month ends.
    """
    by_date = Window.partitionBy("account_id").orderBy("snapshot_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    fell = F.coalesce(F.col("closing_balance") < F.lag("closing_balance").over(by_date), F.lit(False))
    balances = (bank.balance_snapshots.select("account_id", "snapshot_date", "closing_balance", fell.alias("fell"),
                                              F.row_number().over(by_date).alias("place"))
                .withColumn("top", F.last(F.when(~F.col("fell"), F.struct("place", "closing_balance")), ignorenulls=True).over(so_far))
                .select("account_id", "snapshot_date", F.struct(
                    (F.col("place") - F.col("top.place")).cast("long").alias("falling_months"),
                    F.col("top.closing_balance").alias("balance_before_fall"), F.col("closing_balance").alias("last_balance")).alias("run")))
    previous = F.lag("status").over(by_date)
    turns = (bank.account_statuses.select("account_id", "snapshot_date", "status", previous.alias("previous_status"))
             .filter(F.col("status").isin(*LEFT_STATUSES) & (F.col("status") != F.col("previous_status"))))
    # On a shared date the change of status comes first, so only earlier balances count.
    at = Window.partitionBy("account_id").orderBy("snapshot_date", F.col("status").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (turns.unionByName(balances, allowMissingColumns=True)
            .withColumn("run", F.last("run", ignorenulls=True).over(at))
            .filter(F.col("status").isNotNull() & (F.col("run.falling_months") >= min_falling))
            .join(bank.raw.accounts.select("account_id", "customer_id"), "account_id", "left")
            .select("account_id", "customer_id", F.col("snapshot_date").alias("status_date"), "previous_status", "status",
                    "run.falling_months", "run.balance_before_fall", "run.last_balance"))


def account_churn_signals(spark: SparkSession, root: str, min_falling: int = 3) -> DataFrame:
    """Accounts that turned Dormant or Closed after months of falling balances."""
    return build_account_churn_signals(Bank(spark, root), min_falling)


# --- Champion and challenger -----------------------------------------------------

def compare_rankings(values: DataFrame, fraction: Decimal = TOP_FRACTION) -> DataFrame:
    """How well each model's values rank defaults above other snapshots.

    ``values`` holds ``model``, ``value``, ``label`` (0 or 1), ``outstanding_balance``, ``loan_id`` and ``snapshot_date``.
    Rows are numbered from the highest value down by a distributed sort; tied rows share their mean
    place. The defaults' places give the area under the ROC curve exactly, without pairing them with other rows.
    """
    order = [F.col("model"), F.col("value").desc(), F.col("outstanding_balance").desc(), F.col("loan_id"), F.col("snapshot_date")]
    ranked = materialize(ordinal_rank(values, order, "place"), "ranked_values")
    models = ranked.groupBy("model").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("scored"),
                                         F.sum("label").cast("long").alias("defaults"))
    rows = ranked.join(F.broadcast(models), "model").withColumn("place", F.col("place") - F.col("first") + 1)
    top = F.greatest(F.lit(1), F.ceil(F.col("scored").cast("decimal(20,0)") * F.lit(fraction)))
    ties = rows.groupBy("model", "value").agg(
        F.sum("label").cast("decimal(38,0)").alias("hits"), (2 * F.min("place") + F.count(F.lit(1)) - 1).alias("double_place"),
        F.sum(F.when(F.col("place") <= top, F.col("label")).otherwise(0)).alias("top_hits"))
    placed = ties.groupBy("model").agg(F.sum(F.col("hits") * F.col("double_place")).alias("places"),
                                       F.sum("top_hits").cast("long").alias("top_5pct_defaults"))
    hits, others = F.col("defaults").cast("double"), (F.col("scored") - F.col("defaults")).cast("double")
    beaten = F.col("places").cast("double") / 2 - hits * (hits + 1) / 2
    auc = F.when((hits > 0) & (others > 0), 1 - beaten / (hits * others))
    return models.join(placed, "model").select("model", "scored", "defaults", auc.alias("auc"), "top_5pct_defaults")


def build_champion_challenger_test(bank: Bank, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """The rule score against the trained model, on labelled snapshots later than those it learned from.

    Both rank the same snapshots: those that the rule score can score. A test without any snapshot still
    has a row for each model.
    """
    features = materialize(build_model_features(bank), "model_features")
    tested = features.filter(F.col("label").isNotNull() & (F.col("snapshot_date") > F.lit(cutoff)) & (F.col("rule_score") >= 0))
    both = tested.join(score_by_default_model(features, cutoff), ["loan_id", "snapshot_date"])
    models = F.array(F.struct(F.lit("rule_score").alias("model"), F.col("rule_score").alias("value")),
                     F.struct(F.lit("trained_model").alias("model"), F.col("default_probability").alias("value")))
    values = both.select("loan_id", "snapshot_date", F.col("balance").alias("outstanding_balance"), F.col("label").cast("int").alias("label"),
                         F.explode(models).alias("m")).select("m.*", "loan_id", "snapshot_date", "outstanding_balance", "label")
    names = bank.spark.createDataFrame([("rule_score",), ("trained_model",)], "model string")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (names.join(compare_rankings(values), "model", "left")
            .select("model", count("scored"), count("defaults"), "auc", count("top_5pct_defaults")))


def champion_challenger_test(spark: SparkSession, root: str) -> DataFrame:
    """The rule score and the trained default model, compared on later labelled snapshots."""
    return build_champion_challenger_test(Bank(spark, root))


# --- Fairness ------------------------------------------------------------------

def build_score_fairness_test(bank: Bank) -> DataFrame:
    """Error rates of the high-risk flag per region, segment and vulnerability, and their gaps to all rows.

    Every labelled snapshot is counted once for each attribute in a single pass; a gap is a group's rate
    minus that of all rows. Customers without a region form a group of their own.
    """
    rows = (build_scored_loan_snapshots(bank).filter("risk_band_key IS NOT NULL AND defaulted_next_12m IS NOT NULL")
            .select("customer_id", (F.col("risk_band_key") >= HIGH_BAND_KEY).alias("flagged"), (F.col("defaulted_next_12m") == 1).alias("hit")))
    groups = F.explode(F.array(*(F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value"))
                                 for a in GROUP_ATTRIBUTES))).alias("g")
    counts = (rows.join(bank.customers.select("customer_id", *GROUP_ATTRIBUTES), "customer_id").select("flagged", "hit", groups)
              .groupBy("g.attribute", "g.group_value")
              .agg(F.count(F.lit(1)).alias("scored"), F.count_if("hit").alias("defaults"),
                   F.count_if(F.col("flagged") & ~F.col("hit")).alias("wrong"), F.count_if(~F.col("flagged") & F.col("hit")).alias("missed")))
    # Each attribute splits up all rows, so its groups add up to them.
    every = Window.partitionBy("attribute")
    rate = lambda part, whole: F.when(whole != 0, part / whole)
    paid, paid_of_all = F.col("scored") - F.col("defaults"), F.sum(F.col("scored") - F.col("defaults")).over(every)
    wrong, missed = rate(F.col("wrong"), paid), rate(F.col("missed"), F.col("defaults"))
    return counts.select(
        "attribute", "group_value", F.col("scored").cast("long").alias("scored"), F.col("defaults").cast("long").alias("defaults"),
        wrong.alias("wrongly_flagged_rate"), missed.alias("missed_default_rate"),
        (wrong - rate(F.sum("wrong").over(every), paid_of_all)).alias("wrongly_flagged_gap"),
        (missed - rate(F.sum("missed").over(every), F.sum("defaults").over(every))).alias("missed_default_gap"))


def score_fairness_test(spark: SparkSession, root: str) -> DataFrame:
    """How often each customer group is wrongly flagged as high risk, or its defaults missed."""
    return build_score_fairness_test(Bank(spark, root))


# Reference SQL (DuckDB dialect).
ARREARS_VINTAGE_CURVES_SQL = f"""
WITH {LOAN_SNAPSHOTS_CTE},
cohorts AS (SELECT loan_id, date_trunc('month', min(snapshot_date)) AS cohort FROM snaps GROUP BY loan_id),
newest AS (SELECT date_trunc('month', max(snapshot_date)) AS month FROM snaps),
grid AS (
  SELECT c.cohort, CAST(g.m AS INTEGER) AS months_on_book
  FROM (SELECT DISTINCT cohort FROM cohorts) c, newest n, unnest(generate_series(0, datediff('month', c.cohort, n.month))) AS g(m)
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, g.months_on_book, count(*) AS loans,
       count(*) FILTER (WHERE late) AS ever_30_plus_dpd, count(*) FILTER (WHERE late) / count(*) AS share
FROM (
  SELECT g.cohort, g.months_on_book, c.loan_id,
         coalesce(bool_or(s.days_past_due >= 30 AND date_trunc('month', s.snapshot_date) <= g.cohort + to_months(g.months_on_book)), false) AS late
  FROM grid g JOIN cohorts c ON c.cohort = g.cohort JOIN snaps s ON s.loan_id = c.loan_id
  GROUP BY ALL
) g
GROUP BY g.cohort, g.months_on_book
"""

ACCOUNT_CHURN_SIGNALS_SQL = """
WITH statuses AS (
  SELECT account_id, snapshot_date, status FROM account_status_history
  QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY ingest_seq DESC) = 1
),
balances AS (
  SELECT account_id, snapshot_date, closing_balance FROM balance_snapshots
  QUALIFY row_number() OVER (PARTITION BY account_id, snapshot_date ORDER BY ingest_seq DESC) = 1
),
turns AS (
  SELECT *, lag(status) OVER (PARTITION BY account_id ORDER BY snapshot_date) AS previous_status FROM statuses
  QUALIFY status IN ('Dormant', 'Closed') AND previous_status <> status
),
before AS (
  SELECT t.account_id, t.snapshot_date AS status_date, t.previous_status, t.status, b.closing_balance,
         row_number() OVER latest AS back, lead(b.closing_balance) OVER latest AS earlier
  FROM turns t JOIN balances b ON b.account_id = t.account_id AND b.snapshot_date < t.snapshot_date
  WINDOW latest AS (PARTITION BY t.account_id, t.snapshot_date ORDER BY b.snapshot_date DESC)
),
runs AS (
  SELECT account_id, status_date, previous_status, status,
         min(back) FILTER (WHERE NOT coalesce(closing_balance < earlier, false)) AS stop, max_by(closing_balance, -back) AS last_balance,
         list(closing_balance ORDER BY back) AS history
  FROM before GROUP BY ALL
)
SELECT r.account_id, a.customer_id, r.status_date, r.previous_status, r.status, r.stop - 1 AS falling_months,
       r.history[r.stop] AS balance_before_fall, r.last_balance
FROM runs r LEFT JOIN accounts a ON a.account_id = r.account_id
WHERE r.stop - 1 >= 3
"""

SCORE_FAIRNESS_TEST_SQL = f"""
WITH {SCORED_SNAPSHOTS_CTE},
rows AS (
  SELECT c.region, c.segment, CAST(c.vulnerability_flag AS VARCHAR) AS vulnerability_flag, s.risk_band_key >= 3 AS flagged,
         s.defaulted_next_12m = 1 AS hit
  FROM scored_banded s JOIN one_customer c ON c.customer_id = s.customer_id
  WHERE s.risk_band_key IS NOT NULL AND s.defaulted_next_12m IS NOT NULL
),
groups AS (
  SELECT 'region' AS attribute, region AS group_value, flagged, hit FROM rows
  UNION ALL SELECT 'segment', segment, flagged, hit FROM rows
  UNION ALL SELECT 'vulnerability_flag', vulnerability_flag, flagged, hit FROM rows
),
overall AS (SELECT avg(CAST(flagged AS INT)) FILTER (WHERE NOT hit) AS wrong, avg(CAST(NOT flagged AS INT)) FILTER (WHERE hit) AS missed FROM rows)
SELECT attribute, group_value, count(*) AS scored, count(*) FILTER (WHERE hit) AS defaults,
       avg(CAST(flagged AS INT)) FILTER (WHERE NOT hit) AS wrongly_flagged_rate,
       avg(CAST(NOT flagged AS INT)) FILTER (WHERE hit) AS missed_default_rate,
       avg(CAST(flagged AS INT)) FILTER (WHERE NOT hit) - any_value(o.wrong) AS wrongly_flagged_gap,
       avg(CAST(NOT flagged AS INT)) FILTER (WHERE hit) - any_value(o.missed) AS missed_default_gap
FROM groups, overall o GROUP BY attribute, group_value
"""
