"""Risk jobs: customer flows, the per-loan risk profile, scored loan snapshots, the
customer risk ranking and the views built on it.

The score is an explainable illustration for prioritising support and arrears
review; it is not a lending model.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import date_key, inflow, outflow, year_month
from ledgerline.functions.risk import (BANDS, DEFAULT_WEIGHTS, ScoreWeights, affordability, affordability_ratio,
                                       band_of_key, dpd_bucket, recommended_action, risk_band_key, risk_score)
from ledgerline.operators.cleaning import keep_by_order
from ledgerline.operators.keys import with_surrogate_key
from ledgerline.operators.lineage import materialize
from ledgerline.operators.ranking import dense_rank, ntile_from_rank, ordinal_rank, with_row_count
from ledgerline.operators.rows import scalar
from ledgerline.plans.bank import Bank
from ledgerline.plans.silver import CLEAN_TRANSACTIONS_CTE as _CLEAN_CTE
from ledgerline.plans.star import VALID_CUSTOMER_ROWS_CTE as _VALID_CTE
from ledgerline.plans.star import customer_keys
from ledgerline.schemas import MONEY, TOTAL

TOP_FRACTION = Decimal("0.05")
VENTILES = 20
# Largest table of ranked distinct scores that may be broadcast back to the rows;
# a decimal(5,1) score takes at most 199,999 distinct values.
SCORE_DOMAIN = 199_999


def build_customer_flows(bank: Bank, start=None, end=None) -> DataFrame:
    """Money in and out per valid customer across all of their accounts.

    Amounts are first summed per account (combined map-side, so a very busy
    account costs one partial row per task), then per customer. With a date bound
    only rows with a readable date inside it count.
    """
    moves = bank.posted_movements
    if start is not None or end is not None:
        moves = moves.filter(F.col("transaction_date").isNotNull())
        if start is not None:
            moves = moves.filter(F.col("transaction_date") >= F.lit(start).cast("date"))
        if end is not None:
            moves = moves.filter(F.col("transaction_date") <= F.lit(end).cast("date"))
    per_account = moves.groupBy("account_id").agg(F.sum(inflow("amount")).alias("_in"),
                                                   F.sum(outflow("amount")).alias("_out"))
    per_customer = (per_account.join(bank.raw.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id").agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out")))
    return (bank.customer_ids.join(per_customer, "customer_id", "left")
            .select("customer_id", F.coalesce("_in", F.lit(0)).cast(MONEY).alias("inflows"),
                    F.coalesce("_out", F.lit(0)).cast(MONEY).alias("outflows")))


def customer_flows(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Total money in and money out per customer, the inputs to affordability."""
    return build_customer_flows(Bank(spark, root), start, end)


def rank_with_top_flag(scored: DataFrame, tie_breakers, rank_name: str = "risk_rank",
                       flag_name: str = "top_5pct_flag", fraction: Decimal = TOP_FRACTION) -> DataFrame:
    """Ordinal rank 1..N by ``risk_score`` descending, then ``tie_breakers``, over rows
    with a score, and a flag for the first ``max(1, ceil(fN))``.

    All rows are ranked in one pass with unscored rows ordered last, so the
    upstream plan runs once (the rank checkpoints it); unscored rows then get a
    NULL rank and flag 0.
    """
    ranked = ordinal_rank(scored, [F.col("risk_score").desc_nulls_last(), *tie_breakers], "_ordinal")
    total = scalar(ranked, F.count("risk_score"))
    cutoff = F.greatest(F.lit(1), F.ceil(F.lit(total).cast("decimal(20,0)") * F.lit(fraction)))
    has_score = F.col("risk_score").isNotNull()
    return (ranked.withColumn(rank_name, F.when(has_score, F.col("_ordinal")))
            .withColumn(flag_name, (has_score & (F.col("_ordinal") <= cutoff)).cast("int"))
            .drop("_ordinal"))


PROFILE_COLUMNS = ["customer_id", "full_name", "region", "segment", "annual_income", "vulnerability_flag",
                   "loan_id", "outstanding_balance", "utilisation_ratio", "days_past_due", "missed_payments_12m",
                   "annual_inflows", "annual_outflows", "affordability_ratio", "risk_score", "risk_band",
                   "recommended_action", "risk_rank", "top_5pct_flag"]


def build_scored_loans(bank: Bank, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """One row per loan of a valid customer with drivers, flows, score, band and action.

    Reports that need no rank build on this frame and are spared the global sort.
    """
    customers = bank.customers.select("customer_id", "full_name", "region", "segment", "annual_income",
                                      "vulnerability_flag")
    flows = build_customer_flows(bank).select("customer_id", F.col("inflows").alias("annual_inflows"),
                                              F.col("outflows").alias("annual_outflows"))
    loans = bank.raw.loans.select("loan_id", "customer_id", "outstanding_balance", "utilisation_ratio",
                                  "days_past_due", "missed_payments_12m")
    base = loans.join(customers, "customer_id").join(flows, "customer_id", "left")
    a = affordability("annual_inflows", "annual_outflows")
    return (base.withColumn("affordability_ratio", affordability_ratio("annual_inflows", "annual_outflows"))
            .withColumn("risk_score", risk_score("utilisation_ratio", "days_past_due", "missed_payments_12m",
                                                 a, "vulnerability_flag", weights))
            .withColumn("risk_band", band_of_key(risk_band_key("risk_score")))
            .withColumn("recommended_action", recommended_action("risk_band")))


def build_customer_risk_profile(bank: Bank, weights: ScoreWeights = DEFAULT_WEIGHTS,
                                fraction: Decimal = TOP_FRACTION) -> DataFrame:
    """The scored loans with their rank and top flag."""
    scored = build_scored_loans(bank, weights)
    tie_breakers = [F.col("outstanding_balance").desc(), F.col("loan_id").asc()]
    return rank_with_top_flag(scored, tie_breakers, fraction=fraction).select(*PROFILE_COLUMNS)


def customer_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Explainable risk profile per loan with ordinal rank and top-5% flag."""
    return build_customer_risk_profile(Bank(spark, root))


def build_flows_to_date(bank: Bank, markers: DataFrame) -> DataFrame:
    """Each customer's posted inflows and outflows dated on or before each marker date.

    ``markers`` has ``customer_id`` and ``snapshot_date``. Daily totals per customer
    (at most one row per customer and day, whatever the transaction volume) are
    interleaved with the marker dates and summed cumulatively per customer; a
    marker sorts after the movements of its own day.
    """
    daily = (bank.dated_posted_movements
             .groupBy("account_id", "transaction_date")
             .agg(F.sum(inflow("amount")).alias("_in"), F.sum(outflow("amount")).alias("_out"))
             .join(bank.raw.accounts.select("account_id", "customer_id"), "account_id")
             .groupBy("customer_id", F.col("transaction_date").alias("_day"))
             .agg(F.sum("_in").alias("_in"), F.sum("_out").alias("_out"))
             .withColumn("_marker", F.lit(0)))
    marks = (markers.select("customer_id", F.col("snapshot_date").alias("_day")).distinct()
             .select("customer_id", "_day", F.lit(None).cast("decimal(28,2)").alias("_in"),
                     F.lit(None).cast("decimal(28,2)").alias("_out"), F.lit(1).alias("_marker")))
    upto = Window.partitionBy("customer_id").orderBy("_day", "_marker").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.unionByName(marks)
            .select("customer_id", "_day", "_marker",
                    F.sum("_in").over(upto).alias("_in"), F.sum("_out").over(upto).alias("_out"))
            .filter(F.col("_marker") == 1)
            .select("customer_id", F.col("_day").alias("snapshot_date"),
                    F.coalesce("_in", F.lit(0)).cast(MONEY).alias("inflows_to_date"),
                    F.coalesce("_out", F.lit(0)).cast(MONEY).alias("outflows_to_date")))


def score_snapshots(bank: Bank, snaps: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Score loan snapshot rows on the customer's flows up to each snapshot date.

    Adds ``inflows_to_date``, ``outflows_to_date``, ``vulnerability_flag``,
    ``risk_score`` and ``risk_band_key``; the score is NULL when a driver is NULL
    or the customer is unknown.
    """
    flows = build_flows_to_date(bank, snaps.select("customer_id", "snapshot_date"))
    customers = bank.customers.select("customer_id", "vulnerability_flag")
    joined = (snaps.join(customers, "customer_id", "left")
              .join(flows, ["customer_id", "snapshot_date"], "left"))
    a = affordability(F.coalesce("inflows_to_date", F.lit(0)), F.coalesce("outflows_to_date", F.lit(0)))
    score = risk_score("utilisation_ratio", "days_past_due", "missed_payments_12m", a, "vulnerability_flag", weights)
    return joined.withColumn("risk_score", score).withColumn("risk_band_key", risk_band_key("risk_score"))


def build_scored_loan_snapshots(bank: Bank, weights: ScoreWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Every last-delivered loan snapshot, scored."""
    return score_snapshots(bank, bank.loan_snapshots, weights)


def build_fact_loan_snapshot(bank: Bank, customers: DataFrame | None = None,
                             weights: ScoreWeights = DEFAULT_WEIGHTS, scored: DataFrame | None = None) -> DataFrame:
    """Loan snapshot fact keyed 1..N by (loan, date) with customer key, score and band key.

    ``scored`` optionally supplies the scored snapshots, say, a written table.
    """
    customers = customers if customers is not None else customer_keys(bank)
    scored = (scored if scored is not None else build_scored_loan_snapshots(bank, weights)).select(
        "loan_id", "customer_id", "snapshot_date", "outstanding_balance", "credit_limit", "utilisation_ratio",
        "days_past_due", "missed_payments_12m", "risk_score", "risk_band_key")
    keyed = with_surrogate_key(scored, ["loan_id", "snapshot_date"], "loan_snapshot_key")
    return (keyed.join(customers.select("customer_id", "customer_key"), "customer_id", "left")
            .select("loan_snapshot_key", "loan_id", "customer_key",
                    date_key("snapshot_date").alias("snapshot_date_key"), "outstanding_balance", "credit_limit",
                    "utilisation_ratio", "days_past_due", "missed_payments_12m", "risk_score", "risk_band_key"))


def fact_loan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each loan's monthly state scored on the customer's flows up to that date."""
    return build_fact_loan_snapshot(Bank(spark, root))


LATEST_LOAN_COLUMNS = ["customer_id", "loan_id", "snapshot_date", "outstanding_balance", "utilisation_ratio",
                       "days_past_due", "missed_payments_12m"]


def build_latest_loan_snapshot(bank: Bank) -> DataFrame:
    """Each customer's newest loan snapshot; on a shared date the greatest loan ID wins."""
    snaps = bank.loan_snapshots.select(*LATEST_LOAN_COLUMNS, "credit_limit", "defaulted_next_12m", "ingest_seq")
    return keep_by_order(snaps, ["customer_id"], ["snapshot_date", "loan_id"], "max")


def latest_loan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's newest loan snapshot, choosing the highest loan ID on ties."""
    return build_latest_loan_snapshot(Bank(spark, root)).select(*LATEST_LOAN_COLUMNS)


RANKING_COLUMNS = ["customer_id", "region", "segment", "outstanding_balance", "utilisation_ratio", "days_past_due",
                   "missed_payments_12m", "risk_score", "risk_band", "risk_rank", "risk_ventile", "top_5pct_flag"]


def build_scored_customers(bank: Bank, weights: ScoreWeights = DEFAULT_WEIGHTS, scored: DataFrame | None = None) -> DataFrame:
    """Latest loan of each valid customer, where it can be scored, with its band.

    With ``scored``, all scored snapshots, the latest is picked from them; otherwise only the latest is scored.
    """
    if scored is not None:
        latest = keep_by_order(scored, ["customer_id"], ["snapshot_date", "loan_id"], "max")
    else:
        latest = score_snapshots(bank, build_latest_loan_snapshot(bank), weights)
    return (latest.filter(F.col("risk_band_key").isNotNull())
            .join(bank.customers.select("customer_id", "region", "segment"), "customer_id")
            .withColumn("risk_band", band_of_key("risk_band_key")))


def build_customer_risk_ranking(bank: Bank, weights: ScoreWeights = DEFAULT_WEIGHTS, scored: DataFrame | None = None) -> DataFrame:
    """The scored customers with dense rank, ventile and top-5% flag."""
    rows = build_scored_customers(bank, weights, scored)
    order = [F.col("risk_score").desc(), F.col("outstanding_balance").desc(), F.col("customer_id").asc()]
    ordered = with_row_count(ordinal_rank(rows, order, "_ordinal"), "_total")
    ordered = dense_rank(ordered, "risk_score", descending=True, name="risk_rank", max_distinct=SCORE_DOMAIN)
    ventile = ntile_from_rank("_ordinal", "_total", VENTILES)
    return (ordered.withColumn("risk_ventile", ventile)
            .withColumn("top_5pct_flag", (F.col("risk_ventile") == 1).cast("int"))
            .select(*RANKING_COLUMNS))


def customer_risk_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Customer risk ranking: latest scored loan per customer, dense rank, ventile, top-5% flag."""
    return build_customer_risk_ranking(Bank(spark, root))


def build_top_risk_extract(customers: DataFrame, limit: int = 50) -> DataFrame:
    """Up to ``limit`` customers of the first ventile, in rank order.

    ``customers`` are the scored ones (see :func:`build_scored_customers`). They are counted in the pass that finds
    the top rows, and nobody ranks above those, so their ranks follow from themselves: no global sort is needed.
    """
    seen = Observation()
    order = [F.col("risk_score").desc(), F.col("outstanding_balance").desc(), F.col("customer_id").asc()]
    wanted = customers.select("customer_id", "region", "segment", "outstanding_balance", "risk_score", "risk_band")
    top = wanted.observe(seen, F.count(F.lit(1)).alias("rows")).orderBy(*order).limit(limit)
    rows = top.collect()
    first_ventile = -(-seen.get["rows"] // VENTILES)
    kept = customers.sparkSession.createDataFrame(rows[:first_ventile], wanted.schema)
    return kept.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *wanted.columns,
                       F.dense_rank().over(Window.orderBy(order[0])).alias("risk_rank"))


def top_risk_extract(spark: SparkSession, root: str) -> DataFrame:
    """Review list: up to 50 flagged top-5% customers in rank order."""
    return build_top_risk_extract(build_scored_customers(Bank(spark, root)))


def arrears_exposure(balance: str = "outstanding_balance", dpd: str = "days_past_due"):
    return F.sum(F.when(F.col(dpd) >= 30, F.col(balance)).otherwise(F.lit(0).cast(MONEY)))


def build_executive_risk_mi(scored: DataFrame) -> DataFrame:
    """Customers, exposure, mean score, 30+ DPD exposure and arrears rate per region and band."""
    arrears = F.count_if(F.col("days_past_due") >= 30).cast("decimal(20,0)")
    rate = F.round(arrears / F.count(F.lit(1)).cast("decimal(20,0)"), 4).cast("decimal(9,4)")
    return scored.groupBy("region", "risk_band").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("outstanding_balance").cast(TOTAL).alias("exposure"),
        F.avg(F.col("risk_score").cast("double")).alias("average_risk_score"),
        arrears_exposure().cast(TOTAL).alias("exposure_30_plus_dpd"),
        rate.alias("customer_arrears_rate"))


def executive_risk_mi(spark: SparkSession, root: str) -> DataFrame:
    """Executive MI per region and risk band."""
    return build_executive_risk_mi(build_scored_customers(Bank(spark, root)))


def build_risk_band_summary(scored: DataFrame) -> DataFrame:
    return (scored.groupBy("risk_band")
            .agg(F.min("risk_score").alias("min_score"), F.max("risk_score").alias("max_score"),
                 F.count(F.lit(1)).cast("long").alias("customers"))
            .orderBy(F.col("min_score").desc()))


def risk_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest score and customer count per band, highest band first."""
    return build_risk_band_summary(build_scored_customers(Bank(spark, root)))


def build_exposure_trend(bank: Bank) -> DataFrame:
    return bank.loan_snapshots.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("loans"),
        F.sum("outstanding_balance").cast(TOTAL).alias("exposure"),
        arrears_exposure().cast(TOTAL).alias("exposure_30_plus_dpd"))


def exposure_trend(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio exposure and 30+ DPD exposure per snapshot date."""
    return build_exposure_trend(Bank(spark, root))


def build_risk_band_migration(scored: DataFrame) -> DataFrame:
    """Pairs of consecutive scorings per loan counted by month and (from, to) band.

    The window is per loan, whose rows are bounded by the number of snapshot dates.
    """
    prev = Window.partitionBy("loan_id").orderBy("snapshot_date")
    pairs = scored.select("snapshot_date", F.lag("risk_band_key").over(prev).alias("_from"),
                          F.col("risk_band_key").alias("_to"))
    return (pairs.filter(F.col("_from").isNotNull() & F.col("_to").isNotNull())
            .groupBy(year_month("snapshot_date").alias("year_month"),
                     band_of_key("_from").alias("from_band"), band_of_key("_to").alias("to_band"))
            .agg(F.count(F.lit(1)).cast("long").alias("loans")))


def risk_band_migration(spark: SparkSession, root: str) -> DataFrame:
    """Loans moving between bands from one monthly scoring to the next."""
    bank = Bank(spark, root)
    return build_risk_band_migration(build_scored_loan_snapshots(bank))


def build_score_stability(scored: DataFrame, floor: float = 0.0001) -> DataFrame:
    """Population stability index of the band mix from each month to the nearest earlier one."""
    rows = scored.filter(F.col("risk_band_key").isNotNull()).withColumn("year_month", year_month("snapshot_date"))
    # The scored snapshots are summarised once into a small (month, band) table that
    # every later step reads.
    counts = materialize(rows.groupBy("year_month", "risk_band_key").agg(F.count(F.lit(1)).alias("_n")),
                         "band_counts")
    months = counts.groupBy("year_month").agg(F.sum("_n").cast("long").alias("rows"))
    # Every month gets all four bands; a share of 0 becomes the floor.
    band_keys = F.array(*[F.lit(k) for k in range(1, len(BANDS) + 1)])
    shares = (months.select("year_month", "rows", F.explode(band_keys).alias("risk_band_key"))
              .join(counts, ["year_month", "risk_band_key"], "left")
              .select("year_month", "risk_band_key",
                      F.coalesce(F.col("_n") / F.col("rows"), F.lit(floor)).alias("_p")))
    # One row per month present; its window is small and bounded by the calendar.
    prev = months.select("year_month", "rows",
                         F.lag("year_month").over(Window.orderBy("year_month")).alias("_prev"))
    cur = shares.alias("c")
    old = shares.select(F.col("year_month").alias("_prev"), "risk_band_key", F.col("_p").alias("_q"))
    terms = (prev.filter(F.col("_prev").isNotNull())
             .join(cur, "year_month").join(old, ["_prev", "risk_band_key"])
             .select("year_month", "rows", ((F.col("_p") - F.col("_q")) * F.log(F.col("_p") / F.col("_q"))).alias("_t")))
    return terms.groupBy("year_month", "rows").agg(F.sum("_t").alias("psi")).select("year_month", "rows", "psi")


def score_stability(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month population stability index of the rule score's band mix."""
    return build_score_stability(build_scored_loan_snapshots(Bank(spark, root)))


def build_band_default_backtest(scored: DataFrame) -> DataFrame:
    rows = scored.filter(F.col("risk_band_key").isNotNull())
    labelled = F.count("defaulted_next_12m")
    defaults = F.count_if(F.col("defaulted_next_12m") == 1)
    return (rows.groupBy(year_month("snapshot_date").alias("year_month"), band_of_key("risk_band_key").alias("risk_band"))
            .agg(F.count(F.lit(1)).cast("long").alias("scored"), labelled.cast("long").alias("labelled"),
                 defaults.cast("long").alias("defaults"))
            .withColumn("default_rate", F.when(F.col("labelled") > 0,
                                               F.col("defaults").cast("double") / F.col("labelled"))))


def band_default_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Observed 12-month default rate per risk band and snapshot month."""
    return build_band_default_backtest(build_scored_loan_snapshots(Bank(spark, root)))


def build_arrears_roll_rates(bank: Bank) -> DataFrame:
    """Loans moving between days-past-due buckets from one snapshot to the loan's next.

    The classic roll-rate view of arrears: for each month of the later snapshot
    and each (from, to) bucket pair, the number of loans and their share of all
    loans that started that month's pairs in the same bucket. The window is per
    loan and bounded by its number of snapshots.
    """
    snaps = bank.loan_snapshots.select("loan_id", "snapshot_date", dpd_bucket().alias("_bucket"))
    prev = Window.partitionBy("loan_id").orderBy("snapshot_date")
    pairs = (snaps.select("snapshot_date", F.lag("_bucket").over(prev).alias("from_bucket"),
                          F.col("_bucket").alias("to_bucket"))
             .filter(F.col("from_bucket").isNotNull()))
    counts = pairs.groupBy(year_month("snapshot_date").alias("year_month"), "from_bucket", "to_bucket") \
        .agg(F.count(F.lit(1)).cast("long").alias("loans"))
    # The share divides by a per-(month, bucket) total over the aggregated table.
    starts = F.sum("loans").over(Window.partitionBy("year_month", "from_bucket"))
    return counts.withColumn("roll_rate", F.col("loans") / starts)


def arrears_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month roll rates between days-past-due buckets of the loan snapshots."""
    return build_arrears_roll_rates(Bank(spark, root))


# Reference SQL (DuckDB dialect).


def score_sql(u: str, d: str, m: str, a: str, v: str) -> str:
    """The rule score as a DuckDB expression; half-up rounding on the decimal value."""
    raw = (f"42 * CAST({u} AS DOUBLE) + 25 * least(CAST({d} AS DOUBLE) / 90, 1) "
           f"+ 18 * least(CAST({m} AS DOUBLE) / 4, 1) + 10 * least(({a}) / 1.1, 1) + 5 * CAST({v} AS DOUBLE)")
    return (f"CASE WHEN {u} IS NULL OR {d} IS NULL OR {m} IS NULL OR {v} IS NULL THEN NULL ELSE "
            f"CAST(least(100, round(CAST({raw} AS DECIMAL(38,10)), 1)) AS DECIMAL(5,1)) END")


def band_key_sql(score: str) -> str:
    return (f"CASE WHEN {score} IS NULL THEN NULL WHEN {score} < 40 THEN 1 WHEN {score} < 60 THEN 2 "
            f"WHEN {score} < 75 THEN 3 ELSE 4 END")


def band_sql(key: str) -> str:
    return (f"CASE {key} WHEN 1 THEN 'Low' WHEN 2 THEN 'Medium' WHEN 3 THEN 'High' "
            f"WHEN 4 THEN 'Critical' END")


def affordability_sql(inflows: str, outflows: str) -> str:
    return f"CAST({outflows} AS DOUBLE) / greatest(CAST({inflows} AS DOUBLE), 1)"


ONE_CUSTOMER_CTE = f"""{_VALID_CTE},
one_customer AS (
  SELECT * FROM valid_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY full_name NULLS FIRST, birth_year NULLS FIRST,
      region NULLS FIRST, segment NULLS FIRST, annual_income NULLS FIRST, tenure_months NULLS FIRST,
      vulnerability_flag NULLS FIRST, data_classification NULLS FIRST) = 1
)"""

FLOWS_CTE = f"""{_CLEAN_CTE}, {ONE_CUSTOMER_CTE},
flows AS (
  SELECT c.customer_id,
         CAST(coalesce(sum(CASE WHEN t.amount > 0 THEN t.amount ELSE 0 END), 0) AS DECIMAL(18,2)) AS inflows,
         CAST(coalesce(sum(CASE WHEN t.amount < 0 THEN -t.amount ELSE 0 END), 0) AS DECIMAL(18,2)) AS outflows
  FROM (SELECT DISTINCT customer_id FROM valid_customers) c
  LEFT JOIN accounts a ON a.customer_id = c.customer_id
  LEFT JOIN clean_transactions t ON t.account_id = a.account_id AND t.is_reversed = 0
  GROUP BY c.customer_id
)"""

CUSTOMER_FLOWS_SQL = f"""
WITH {FLOWS_CTE}
SELECT * FROM flows
"""

PROFILE_CTE = f"""{FLOWS_CTE},
profile_base AS (
  SELECT c.customer_id, c.full_name, c.region, c.segment, c.annual_income, c.vulnerability_flag, l.loan_id,
         l.outstanding_balance, l.utilisation_ratio, l.days_past_due, l.missed_payments_12m,
         f.inflows AS annual_inflows, f.outflows AS annual_outflows
  FROM loans l JOIN one_customer c ON c.customer_id = l.customer_id
  LEFT JOIN flows f ON f.customer_id = l.customer_id
),
profile_scored AS (
  SELECT *, TRY_CAST(round(CAST({affordability_sql('annual_inflows', 'annual_outflows')} AS DECIMAL(38,10)), 4)
                     AS DECIMAL(9,4)) AS affordability_ratio,
         {score_sql('utilisation_ratio', 'days_past_due', 'missed_payments_12m',
                    affordability_sql('annual_inflows', 'annual_outflows'), 'vulnerability_flag')} AS risk_score
  FROM profile_base
),
profile_banded AS (
  SELECT *, {band_sql(band_key_sql('risk_score'))} AS risk_band FROM profile_scored
),
profile_ranked AS (
  SELECT *, CASE WHEN risk_score IS NOT NULL THEN row_number() OVER (PARTITION BY risk_score IS NULL
              ORDER BY risk_score DESC, outstanding_balance DESC, loan_id) END AS risk_rank,
         count(risk_score) OVER () AS scored_rows
  FROM profile_banded
),
profile AS (
  SELECT customer_id, full_name, region, segment, annual_income, vulnerability_flag, loan_id, outstanding_balance,
         utilisation_ratio, days_past_due, missed_payments_12m, annual_inflows, annual_outflows, affordability_ratio,
         risk_score, risk_band,
         CASE risk_band WHEN 'Low' THEN 'Maintain and monitor' WHEN 'Medium' THEN 'Digital budgeting nudge'
              WHEN 'High' THEN 'Proactive affordability contact'
              WHEN 'Critical' THEN 'Specialist support and arrears review' END AS recommended_action,
         risk_rank,
         CASE WHEN risk_rank <= greatest(1, ceil(scored_rows * 0.05)) THEN 1 ELSE 0 END AS top_5pct_flag
  FROM profile_ranked
)"""

CUSTOMER_RISK_PROFILE_SQL = f"""
WITH {PROFILE_CTE}
SELECT * FROM profile
"""

LOAN_SNAPSHOTS_CTE = """
snaps AS (
  SELECT * FROM loan_snapshots
  QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY ingest_seq DESC) = 1
)"""

SCORED_SNAPSHOTS_CTE = f"""{_CLEAN_CTE}, {ONE_CUSTOMER_CTE}, {LOAN_SNAPSHOTS_CTE},
snap_flows AS (
  SELECT s.loan_id, s.snapshot_date,
         coalesce(sum(CASE WHEN t.amount > 0 THEN t.amount ELSE 0 END), 0) AS inflows,
         coalesce(sum(CASE WHEN t.amount < 0 THEN -t.amount ELSE 0 END), 0) AS outflows
  FROM snaps s
  LEFT JOIN accounts a ON a.customer_id = s.customer_id
  LEFT JOIN clean_transactions t ON t.account_id = a.account_id AND t.is_reversed = 0
       AND t.transaction_date IS NOT NULL AND t.transaction_date <= s.snapshot_date
  GROUP BY s.loan_id, s.snapshot_date
),
scored_snaps AS (
  SELECT s.*, c.vulnerability_flag,
         {score_sql('s.utilisation_ratio', 's.days_past_due', 's.missed_payments_12m',
                    affordability_sql('f.inflows', 'f.outflows'), 'c.vulnerability_flag')} AS risk_score
  FROM snaps s LEFT JOIN one_customer c ON c.customer_id = s.customer_id
  JOIN snap_flows f ON f.loan_id = s.loan_id AND f.snapshot_date = s.snapshot_date
),
scored_banded AS (
  SELECT *, {band_key_sql('risk_score')} AS risk_band_key FROM scored_snaps
)"""

FACT_LOAN_SNAPSHOT_SQL = f"""
WITH {SCORED_SNAPSHOTS_CTE},
ckeys AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
          FROM (SELECT DISTINCT customer_id FROM valid_customers))
SELECT row_number() OVER (ORDER BY s.loan_id, s.snapshot_date) AS loan_snapshot_key, s.loan_id, k.customer_key,
       CAST(strftime(s.snapshot_date, '%Y%m%d') AS INTEGER) AS snapshot_date_key, s.outstanding_balance,
       s.credit_limit, s.utilisation_ratio, s.days_past_due, s.missed_payments_12m, s.risk_score, s.risk_band_key
FROM scored_banded s LEFT JOIN ckeys k ON k.customer_id = s.customer_id
"""

LATEST_LOAN_CTE = f"""{LOAN_SNAPSHOTS_CTE},
latest_loan AS (
  SELECT * FROM snaps
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC, loan_id DESC) = 1
)"""

LATEST_LOAN_SNAPSHOT_SQL = f"""
WITH {LATEST_LOAN_CTE}
SELECT customer_id, loan_id, snapshot_date, outstanding_balance, utilisation_ratio, days_past_due,
       missed_payments_12m
FROM latest_loan
"""

RANKING_CTE = f"""{SCORED_SNAPSHOTS_CTE},
latest_scored AS (
  SELECT * FROM scored_banded
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC, loan_id DESC) = 1
),
ranking_base AS (
  SELECT l.customer_id, c.region, c.segment, l.outstanding_balance, l.utilisation_ratio, l.days_past_due,
         l.missed_payments_12m, l.risk_score, {band_sql('l.risk_band_key')} AS risk_band,
         dense_rank() OVER (ORDER BY l.risk_score DESC) AS risk_rank,
         CAST(ntile(20) OVER (ORDER BY l.risk_score DESC, l.outstanding_balance DESC, l.customer_id) AS INTEGER)
           AS risk_ventile
  FROM latest_scored l JOIN one_customer c ON c.customer_id = l.customer_id
  WHERE l.risk_band_key IS NOT NULL
),
ranking AS (
  SELECT *, CASE WHEN risk_ventile = 1 THEN 1 ELSE 0 END AS top_5pct_flag FROM ranking_base
)"""

CUSTOMER_RISK_RANKING_SQL = f"""
WITH {RANKING_CTE}
SELECT * FROM ranking
"""

TOP_RISK_EXTRACT_SQL = f"""
WITH {RANKING_CTE}
SELECT CAST(row_number() OVER (ORDER BY risk_rank, outstanding_balance DESC, customer_id) AS INTEGER) AS position,
       customer_id, region, segment, outstanding_balance, risk_score, risk_band, risk_rank
FROM ranking WHERE top_5pct_flag = 1
ORDER BY risk_rank, outstanding_balance DESC, customer_id
LIMIT 50
"""

EXECUTIVE_RISK_MI_SQL = f"""
WITH {RANKING_CTE}
SELECT region, risk_band, count(*) AS customers, CAST(sum(outstanding_balance) AS DECIMAL(28,2)) AS exposure,
       avg(CAST(risk_score AS DOUBLE)) AS average_risk_score,
       CAST(sum(CASE WHEN days_past_due >= 30 THEN outstanding_balance ELSE 0 END) AS DECIMAL(28,2))
         AS exposure_30_plus_dpd,
       CAST(round(CAST(count(*) FILTER (WHERE days_past_due >= 30) AS DECIMAL(38,10)) / count(*), 4)
            AS DECIMAL(9,4)) AS customer_arrears_rate
FROM ranking GROUP BY region, risk_band
"""

RISK_BAND_SUMMARY_SQL = f"""
WITH {RANKING_CTE}
SELECT risk_band, min(risk_score) AS min_score, max(risk_score) AS max_score, count(*) AS customers
FROM ranking GROUP BY risk_band ORDER BY min_score DESC
"""

EXPOSURE_TREND_SQL = f"""
WITH {LOAN_SNAPSHOTS_CTE}
SELECT snapshot_date, count(*) AS loans, CAST(sum(outstanding_balance) AS DECIMAL(28,2)) AS exposure,
       CAST(sum(CASE WHEN days_past_due >= 30 THEN outstanding_balance ELSE 0 END) AS DECIMAL(28,2))
         AS exposure_30_plus_dpd
FROM snaps GROUP BY snapshot_date
"""

RISK_BAND_MIGRATION_SQL = f"""
WITH {SCORED_SNAPSHOTS_CTE},
pairs AS (
  SELECT snapshot_date, lag(risk_band_key) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS from_key,
         risk_band_key AS to_key
  FROM scored_banded
)
SELECT strftime(snapshot_date, '%Y-%m') AS year_month, {band_sql('from_key')} AS from_band,
       {band_sql('to_key')} AS to_band, count(*) AS loans
FROM pairs WHERE from_key IS NOT NULL AND to_key IS NOT NULL
GROUP BY ALL
"""

SCORE_STABILITY_SQL = f"""
WITH {SCORED_SNAPSHOTS_CTE},
rows AS (SELECT strftime(snapshot_date, '%Y-%m') AS year_month, risk_band_key FROM scored_banded
         WHERE risk_band_key IS NOT NULL),
months AS (SELECT year_month, count(*) AS rows FROM rows GROUP BY year_month),
shares AS (
  SELECT m.year_month, b.k, coalesce(nullif(count(r.risk_band_key), 0) / m.rows, 0.0001) AS p
  FROM months m CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS k) b
  LEFT JOIN rows r ON r.year_month = m.year_month AND r.risk_band_key = b.k
  GROUP BY m.year_month, b.k, m.rows
),
paired AS (SELECT year_month, rows, lag(year_month) OVER (ORDER BY year_month) AS prev FROM months)
SELECT p.year_month, p.rows, sum((c.p - o.p) * ln(c.p / o.p)) AS psi
FROM paired p JOIN shares c ON c.year_month = p.year_month JOIN shares o ON o.year_month = p.prev AND o.k = c.k
GROUP BY p.year_month, p.rows
"""

BAND_DEFAULT_BACKTEST_SQL = f"""
WITH {SCORED_SNAPSHOTS_CTE}
SELECT strftime(snapshot_date, '%Y-%m') AS year_month, {band_sql('risk_band_key')} AS risk_band,
       count(*) AS scored, count(defaulted_next_12m) AS labelled,
       count(*) FILTER (WHERE defaulted_next_12m = 1) AS defaults,
       CASE WHEN count(defaulted_next_12m) > 0
            THEN (count(*) FILTER (WHERE defaulted_next_12m = 1)) / count(defaulted_next_12m) END AS default_rate
FROM scored_banded WHERE risk_band_key IS NOT NULL
GROUP BY ALL
"""

ARREARS_ROLL_RATES_SQL = f"""
WITH {LOAN_SNAPSHOTS_CTE},
tagged AS (
  SELECT loan_id, snapshot_date,
         CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due = 0 THEN '0'
              WHEN days_past_due BETWEEN 1 AND 29 THEN '1-29' WHEN days_past_due BETWEEN 30 AND 59 THEN '30-59'
              WHEN days_past_due BETWEEN 60 AND 89 THEN '60-89' WHEN days_past_due >= 90 THEN '90+' END AS b
  FROM snaps
),
pairs AS (
  SELECT strftime(snapshot_date, '%Y-%m') AS year_month,
         lag(b) OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS from_bucket, b AS to_bucket
  FROM tagged
),
counts AS (
  SELECT year_month, from_bucket, to_bucket, count(*) AS loans FROM pairs WHERE from_bucket IS NOT NULL GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY year_month, from_bucket) AS roll_rate FROM counts
"""
