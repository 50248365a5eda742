"""Report measures, sliceable by month, region and segment.

Each fact is aggregated on its own and the results are joined on the slicer
columns; facts are never joined to each other. Slicers always intersect: a
``where`` predicate and the ``by`` columns both narrow the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import year_month
from ledgerline.functions.risk import is_high_risk
from ledgerline.operators.rows import side_by_side
from ledgerline.plans.bank import Bank
from ledgerline.schemas import TOTAL

CUSTOMER_SLICERS = ("region", "segment")


def signed_parts(amount: str = "amount") -> list[Column]:
    """Partial sums that recombine exactly: net, positive part and negative part.

    A part is NULL where no amount of that sign exists, and stays NULL when summed
    again only if every partial is NULL, so pre-aggregating keeps the semantics.
    """
    a = F.col(amount)
    return [F.sum(a).alias("_net"), F.sum(F.when(a > 0, a)).alias("_pos"), F.sum(F.when(a < 0, a)).alias("_neg")]


def measures_from_parts() -> list[Column]:
    return [F.sum("_net").cast(TOTAL).alias("net_cashflow"), F.sum("_pos").cast(TOTAL).alias("inflows"),
            (-F.sum("_neg")).cast(TOTAL).alias("outflows")]


def savings_rate(inflows: str = "inflows", outflows: str = "outflows") -> Column:
    """(in - out) / in with missing outflows as 0; NULL without inflows or when they are 0."""
    i = F.col(inflows).cast("double")
    o = F.coalesce(F.col(outflows).cast("double"), F.lit(0.0))
    return F.when(i.isNotNull() & (i != 0), (i - o) / i)


def _fits(rows: DataFrame, where: Column) -> bool:
    """Whether ``where`` needs no other column than those of ``rows``."""
    try:
        rows.filter(where).schema
    except AnalysisException:
        return False
    return True


def cashflow_by(bank: Bank, by: Sequence[str] = ("year_month",), where: Column | None = None) -> DataFrame:
    """Net cash flow, inflows, outflows and savings rate over posted, dated transactions.

    ``by`` may hold ``year_month``, ``region`` and ``segment``. Without a customer
    slicer, in ``by`` or in ``where``, the rows are the transaction fact (known accounts); with one
    they are the star join (valid customers, a repeated customer ID counting per match).
    Amounts are summed per (account, month) before any join, so a busy account is
    combined map-side.
    """
    by = list(by)
    per_account = (bank.dated_posted_movements
                   .groupBy("account_id", year_month("transaction_date").alias("year_month"))
                   .agg(*signed_parts()))
    if any(c in CUSTOMER_SLICERS for c in by) or (where is not None and not _fits(per_account, where)):
        customers = bank.valid_customers.select("customer_id", *CUSTOMER_SLICERS)
        rows = (per_account.join(bank.raw.accounts.select("account_id", "customer_id"), "account_id")
                .join(customers, "customer_id"))
    else:
        rows = per_account.join(bank.raw.accounts.select("account_id"), "account_id", "left_semi")
    if where is not None:
        rows = rows.filter(where)
    return rows.groupBy(*by).agg(*measures_from_parts()).withColumn("savings_rate", savings_rate())


def risk_measures_by(bank: Bank, profile: DataFrame, by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Headline risk cards, optionally per region and/or segment.

    Customers are counted from the customer dimension and the other cards from
    the risk profile, each aggregated alone and joined on ``by``. Counts over
    nothing are 0; sums over nothing are NULL; a rate with a zero divisor is NULL.
    """
    by = list(by)
    customers = bank.valid_customers
    if where is not None:
        customers, profile = customers.filter(where), profile.filter(where)
    totals = customers.groupBy(*by).agg(F.count_distinct("customer_id").cast("long").alias("total_customers"))
    high = is_high_risk("risk_band")
    cards = profile.groupBy(*by).agg(
        F.sum("outstanding_balance").cast(TOTAL).alias("total_exposure"),
        F.count_distinct(F.when(high, F.col("customer_id"))).cast("long").alias("high_risk_customers"),
        F.sum(F.when(F.col("days_past_due") >= 30, F.col("outstanding_balance"))).cast(TOTAL)
        .alias("exposure_30_plus_dpd"),
        F.avg(F.col("risk_score").cast("double")).alias("average_risk_score"),
        F.sum(F.when(F.col("top_5pct_flag") == 1, F.col("outstanding_balance"))).cast(TOTAL)
        .alias("top_5pct_exposure"),
        F.count_distinct(F.when(high & (F.col("vulnerability_flag") == 1), F.col("customer_id"))).cast("long")
        .alias("vulnerable_high_risk_customers"))
    if by:
        # Customers without a region or segment form a slice of their own, so NULLs must match.
        right = cards.withColumnsRenamed({c: f"_{c}" for c in by})
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])
        there = F.col("total_customers").isNotNull()
        out = totals.join(right, same, "full").withColumns({c: F.when(there, F.col(c)).otherwise(F.col(f"_{c}")) for c in by})
    else:
        out = side_by_side(totals, cards)
    zero_if_none = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
                    for c in ("total_customers", "high_risk_customers", "vulnerable_high_risk_customers")}
    out = out.withColumns(zero_if_none)
    share = F.col("exposure_30_plus_dpd").cast("double") / F.col("total_exposure").cast("double")
    return out.select(
        *by, "total_customers", "total_exposure", "high_risk_customers",
        F.when(F.col("total_customers") != 0,
               F.col("high_risk_customers") / F.col("total_customers")).alias("high_risk_rate"),
        "exposure_30_plus_dpd",
        F.when(F.col("total_exposure") != 0, share).alias("exposure_30_plus_dpd_pct"),
        "average_risk_score", "top_5pct_exposure", "vulnerable_high_risk_customers")
