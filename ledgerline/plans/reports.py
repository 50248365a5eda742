"""Report jobs over the risk profile: arrears buckets, outcome monitoring, the
executive brief, region entitlements, drill-through, headline measures and
control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.risk import DPD_BUCKETS, UNKNOWN_BUCKET, dpd_bucket
from ledgerline.operators.joins import join_mapping
from ledgerline.operators.lineage import materialize
from ledgerline.operators.rows import side_by_side
from ledgerline.plans.bank import Bank
from ledgerline.plans.measures import risk_measures_by
from ledgerline.plans.risk import PROFILE_CTE, build_customer_risk_profile, build_scored_loans
from ledgerline.schemas import TOTAL
from ledgerline.session import output_dir
from ledgerline.sources import runs
from ledgerline.sources.files import write_csv


def loans_of_valid_customers(bank: Bank) -> DataFrame:
    return bank.raw.loans.join(bank.valid_customers.select("customer_id"), "customer_id", "left_semi")


def build_dpd_buckets(loans: DataFrame) -> DataFrame:
    """Exactly one row per bucket, empty buckets included with 0 loans and 0.00 exposure."""
    spark = loans.sparkSession
    labels = [b[0] for b in DPD_BUCKETS] + [UNKNOWN_BUCKET]
    buckets = spark.createDataFrame([(label, i + 1) for i, label in enumerate(labels)],
                                    "dpd_bucket string, sort_order int")
    counts = loans.groupBy(dpd_bucket().alias("dpd_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("outstanding_balance").alias("_e"))
    return (buckets.join(counts, "dpd_bucket", "left")
            .select("dpd_bucket", "sort_order", F.coalesce("_n", F.lit(0)).cast("long").alias("loans"),
                    F.coalesce("_e", F.lit(0)).cast(TOTAL).alias("exposure")))


def dpd_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Loans and exposure per arrears bucket of days past due."""
    return build_dpd_buckets(loans_of_valid_customers(Bank(spark, root)))


def build_outcome_monitoring(scored: DataFrame) -> DataFrame:
    """Score and band (hence action) mix per region and segment."""
    band = F.col("risk_band")
    return scored.groupBy("region", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("loans"),
        F.avg(F.col("risk_score").cast("double")).alias("average_risk_score"),
        F.count_if(band == "Low").cast("long").alias("low_loans"),
        F.count_if(band == "Medium").cast("long").alias("medium_loans"),
        F.count_if(band == "High").cast("long").alias("high_loans"),
        F.count_if(band == "Critical").cast("long").alias("critical_loans"),
        F.count_if(band.isNull()).cast("long").alias("unscored_loans"))


def outcome_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Responsible-use monitoring: score and band mix per region and segment."""
    return build_outcome_monitoring(build_scored_loans(Bank(spark, root)))


BRIEF_COLUMNS = ["customer_id", "loan_id", "region", "segment", "outstanding_balance", "risk_score", "risk_band",
                 "recommended_action", "risk_rank"]


def build_executive_risk_brief(profile: DataFrame) -> DataFrame:
    """Top-5% rows without names or income."""
    return profile.filter(F.col("top_5pct_flag") == 1).select(*BRIEF_COLUMNS)


def brief_totals(brief: DataFrame) -> DataFrame:
    return brief.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                     F.coalesce(F.sum("outstanding_balance"), F.lit(0)).cast(TOTAL).alias("outstanding_balance"))


def executive_risk_brief(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the top-5% risk rows without personal names, and their totals line, as CSV; return the rows.

    Each call writes a new run folder under ``out_dir`` (by default in the shared output
    folder), with the rows in ``brief`` and the row count and summed balance in ``totals``, and
    publishes it when both are written.
    """
    out_dir = out_dir or f"{output_dir(spark)}/executive_brief"
    run_id = runs.new_run_id()
    folder = runs.run_dir(out_dir, run_id)
    brief = materialize(build_executive_risk_brief(build_customer_risk_profile(Bank(spark, root))), "brief")
    write_csv(brief, f"{folder}/brief")
    write_csv(brief_totals(brief).coalesce(1), f"{folder}/totals")
    runs.publish(spark, out_dir, run_id)
    return brief


def build_region_entitlement_filter(profile: DataFrame, access: DataFrame) -> DataFrame:
    """Profile rows of each user's mapped regions (exact match; NULL regions match nothing).

    Regions are few, so a shuffle join on region would put a whole region in one
    task; the measured mapping is broadcast, or salted when it is too large.
    """
    mapping = access.filter(F.col("region").isNotNull()).select("user_name", "region").distinct()
    rows = profile.filter(F.col("region").isNotNull()).select(
        "loan_id", "customer_id", "region", "outstanding_balance", "risk_score", "risk_band")
    return join_mapping(rows, mapping, ["region"], salt_from=["loan_id"]).select(
        "user_name", "loan_id", "customer_id", "region", "outstanding_balance", "risk_score", "risk_band")


def region_entitlement_filter(spark: SparkSession, root: str) -> DataFrame:
    """Risk profile rows limited to the regions each report user is mapped to."""
    bank = Bank(spark, root)
    return build_region_entitlement_filter(build_scored_loans(bank), bank.raw.region_access)


def build_customer_drillthrough(profile: DataFrame) -> DataFrame:
    inflows = F.col("annual_inflows").cast("double")
    outflows = F.col("annual_outflows").cast("double")
    rate = F.when(inflows != 0, (inflows - outflows) / inflows)
    return profile.select("customer_id", "loan_id", "utilisation_ratio", "affordability_ratio", "outstanding_balance",
                          "risk_band", "risk_rank", "missed_payments_12m", "vulnerability_flag",
                          rate.alias("savings_rate"))


def customer_drillthrough(spark: SparkSession, root: str) -> DataFrame:
    """Drill-through rows per loan: risk drivers plus the customer's savings rate."""
    return build_customer_drillthrough(build_customer_risk_profile(Bank(spark, root)))


def build_portfolio_risk_measures(bank: Bank, profile: DataFrame) -> DataFrame:
    """Headline risk cards in one row. Counts over nothing are 0; sums over nothing are NULL."""
    return risk_measures_by(bank, profile)


def portfolio_risk_measures(spark: SparkSession, root: str) -> DataFrame:
    """Headline risk cards for the executive page."""
    bank = Bank(spark, root)
    return build_portfolio_risk_measures(bank, build_customer_risk_profile(bank))


def build_control_totals(bank: Bank, profile: DataFrame) -> DataFrame:
    """Customer and exposure totals of the profile against the source loans of valid customers."""
    loans = loans_of_valid_customers(bank)
    reported = profile.agg(F.count_distinct("customer_id").cast(TOTAL).alias("c"),
                           F.sum("outstanding_balance").cast(TOTAL).alias("e"))
    source = loans.agg(F.count_distinct("customer_id").cast(TOTAL).alias("sc"),
                       F.sum("outstanding_balance").cast(TOTAL).alias("se"))
    both = side_by_side(reported, source)
    rows = both.select(F.explode(F.array(
        F.struct(F.lit("customers").alias("control"), F.col("c").alias("reported"), F.col("sc").alias("source")),
        F.struct(F.lit("exposure").alias("control"), F.col("e").alias("reported"), F.col("se").alias("source")),
    )).alias("r")).select("r.*")
    diff = (F.col("reported") - F.col("source")).cast(TOTAL)
    return rows.select("control", "reported", "source", diff.alias("difference"),
                       F.coalesce(diff == 0, F.lit(False)).alias("passed"))


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Report totals reconciled to the source loans of valid customers."""
    bank = Bank(spark, root)
    return build_control_totals(bank, build_scored_loans(bank))


# Reference SQL (DuckDB dialect).
DPD_BUCKETS_SQL = f"""
WITH {PROFILE_CTE},
buckets AS (SELECT * FROM (VALUES ('0', 1), ('1-29', 2), ('30-59', 3), ('60-89', 4), ('90+', 5), ('unknown', 6))
            AS b(dpd_bucket, sort_order)),
tagged AS (
  SELECT CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due = 0 THEN '0'
              WHEN days_past_due BETWEEN 1 AND 29 THEN '1-29' WHEN days_past_due BETWEEN 30 AND 59 THEN '30-59'
              WHEN days_past_due BETWEEN 60 AND 89 THEN '60-89' WHEN days_past_due >= 90 THEN '90+' END AS dpd_bucket,
         outstanding_balance
  FROM profile
)
SELECT b.dpd_bucket, b.sort_order, count(t.dpd_bucket) AS loans,
       CAST(coalesce(sum(t.outstanding_balance), 0) AS DECIMAL(28,2)) AS exposure
FROM buckets b LEFT JOIN tagged t ON t.dpd_bucket = b.dpd_bucket
GROUP BY b.dpd_bucket, b.sort_order
"""

OUTCOME_MONITORING_SQL = f"""
WITH {PROFILE_CTE}
SELECT region, segment, count(*) AS loans, avg(CAST(risk_score AS DOUBLE)) AS average_risk_score,
       count(*) FILTER (WHERE risk_band = 'Low') AS low_loans,
       count(*) FILTER (WHERE risk_band = 'Medium') AS medium_loans,
       count(*) FILTER (WHERE risk_band = 'High') AS high_loans,
       count(*) FILTER (WHERE risk_band = 'Critical') AS critical_loans,
       count(*) FILTER (WHERE risk_band IS NULL) AS unscored_loans
FROM profile GROUP BY region, segment
"""

EXECUTIVE_RISK_BRIEF_SQL = f"""
WITH {PROFILE_CTE}
SELECT customer_id, loan_id, region, segment, outstanding_balance, risk_score, risk_band, recommended_action,
       risk_rank
FROM profile WHERE top_5pct_flag = 1
"""

REGION_ENTITLEMENT_FILTER_SQL = f"""
WITH {PROFILE_CTE},
mapping AS (SELECT DISTINCT user_name, region FROM region_access WHERE region IS NOT NULL)
SELECT m.user_name, p.loan_id, p.customer_id, p.region, p.outstanding_balance, p.risk_score, p.risk_band
FROM profile p JOIN mapping m ON m.region = p.region
"""

CUSTOMER_DRILLTHROUGH_SQL = f"""
WITH {PROFILE_CTE}
SELECT customer_id, loan_id, utilisation_ratio, affordability_ratio, outstanding_balance, risk_band, risk_rank,
       missed_payments_12m, vulnerability_flag,
       CASE WHEN annual_inflows <> 0 THEN (CAST(annual_inflows AS DOUBLE) - CAST(annual_outflows AS DOUBLE))
            / CAST(annual_inflows AS DOUBLE) END AS savings_rate
FROM profile
"""

PORTFOLIO_RISK_MEASURES_SQL = f"""
WITH {PROFILE_CTE},
cards AS (
  SELECT CAST(sum(outstanding_balance) AS DECIMAL(28,2)) AS total_exposure,
         count(DISTINCT customer_id) FILTER (WHERE risk_band IN ('High', 'Critical')) AS high_risk_customers,
         CAST(sum(outstanding_balance) FILTER (WHERE days_past_due >= 30) AS DECIMAL(28,2)) AS exposure_30_plus_dpd,
         avg(CAST(risk_score AS DOUBLE)) AS average_risk_score,
         CAST(sum(outstanding_balance) FILTER (WHERE top_5pct_flag = 1) AS DECIMAL(28,2)) AS top_5pct_exposure,
         count(DISTINCT customer_id) FILTER (WHERE risk_band IN ('High', 'Critical') AND vulnerability_flag = 1)
           AS vulnerable_high_risk_customers
  FROM profile
),
total AS (SELECT count(DISTINCT customer_id) AS total_customers FROM valid_customers)
SELECT total_customers, total_exposure, high_risk_customers,
       CASE WHEN total_customers <> 0 THEN high_risk_customers / total_customers END AS high_risk_rate,
       exposure_30_plus_dpd,
       CASE WHEN total_exposure <> 0 THEN CAST(exposure_30_plus_dpd AS DOUBLE) / CAST(total_exposure AS DOUBLE) END
         AS exposure_30_plus_dpd_pct,
       average_risk_score, top_5pct_exposure, vulnerable_high_risk_customers
FROM total, cards
"""

CONTROL_TOTALS_SQL = f"""
WITH {PROFILE_CTE},
src AS (SELECT * FROM loans WHERE customer_id IN (SELECT customer_id FROM valid_customers)),
t AS (
  SELECT (SELECT count(DISTINCT customer_id) FROM profile) AS rc, (SELECT sum(outstanding_balance) FROM profile) AS re,
         (SELECT count(DISTINCT customer_id) FROM src) AS sc, (SELECT sum(outstanding_balance) FROM src) AS se
)
SELECT 'customers' AS control, CAST(rc AS DECIMAL(28,2)) AS reported, CAST(sc AS DECIMAL(28,2)) AS source,
       CAST(rc - sc AS DECIMAL(28,2)) AS difference, rc = sc AS passed FROM t
UNION ALL
SELECT 'exposure', CAST(re AS DECIMAL(28,2)), CAST(se AS DECIMAL(28,2)), CAST(re - se AS DECIMAL(28,2)),
       coalesce(re = se, false) FROM t
"""
