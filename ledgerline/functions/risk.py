"""The explainable rule-based risk score, its bands and recommended actions.

The score is illustrative and must not drive lending decisions: it ranks loans for
supportive contact and arrears review. Weights, caps and cut-offs are parameters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.columns import col
from ledgerline.schemas import RATIO, SCORE

# Band labels from lowest to highest risk, their lower score bounds (inclusive)
# and the recommended action for each band.
BANDS = ("Low", "Medium", "High", "Critical")
BAND_CUTOFFS = (40.0, 60.0, 75.0)
ACTIONS = {
    "Low": "Maintain and monitor",
    "Medium": "Digital budgeting nudge",
    "High": "Proactive affordability contact",
    "Critical": "Specialist support and arrears review",
}
HIGH_RISK_BANDS = ("High", "Critical")


@dataclass(frozen=True)
class ScoreWeights:
    """Points for each driver and the level at which each capped driver saturates."""

    utilisation: float = 42.0
    days_past_due: float = 25.0
    missed_payments: float = 18.0
    affordability: float = 10.0
    vulnerability: float = 5.0
    days_past_due_cap: float = 90.0
    missed_payments_cap: float = 4.0
    affordability_cap: float = 1.1
    max_score: float = 100.0


DEFAULT_WEIGHTS = ScoreWeights()


def affordability(inflows: str | Column, outflows: str | Column) -> Column:
    """Outflows over inflows with the denominator floored at 1, in double."""
    return col(outflows).cast("double") / F.greatest(col(inflows).cast("double"), F.lit(1.0))


def affordability_ratio(inflows: str | Column, outflows: str | Column) -> Column:
    """The published ratio: exact decimal quotient rounded half up to 4 places."""
    quotient = col(outflows) / F.greatest(col(inflows), F.lit(1).cast("decimal(18,2)"))
    return F.round(quotient, 4).try_cast(RATIO)


def score_points(utilisation: str | Column, days_past_due: str | Column, missed_payments: str | Column,
                 affordability_value: str | Column, vulnerability: str | Column,
                 weights: ScoreWeights = DEFAULT_WEIGHTS) -> dict[str, Column]:
    """The points that each driver adds to the score, in double; they mean nothing where a driver is NULL."""
    part = lambda value, cap: F.least(col(value).cast("double") / F.lit(cap), F.lit(1.0))
    return {
        "utilisation": F.lit(weights.utilisation) * col(utilisation).cast("double"),
        "arrears": F.lit(weights.days_past_due) * part(days_past_due, weights.days_past_due_cap),
        "missed_payment": F.lit(weights.missed_payments) * part(missed_payments, weights.missed_payments_cap),
        "affordability": F.lit(weights.affordability) * part(affordability_value, weights.affordability_cap),
        "vulnerability": F.lit(weights.vulnerability) * col(vulnerability).cast("double"),
    }


def risk_score(utilisation: str | Column, days_past_due: str | Column, missed_payments: str | Column,
               affordability_value: str | Column, vulnerability: str | Column,
               weights: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """``min(100, round_half_up(42u + 25 min(d/90,1) + 18 min(m/4,1) + 10 min(a/1.1,1) + 5v, 1))``.

    Evaluated in double with the terms added in that order. Utilisation is not
    capped, the total is. A NULL driver gives a NULL score (``least`` skips NULLs,
    which would otherwise award full points).
    """
    drivers = utilisation, days_past_due, missed_payments, affordability_value, vulnerability
    raw = reduce(add, score_points(*drivers, weights).values())
    score = F.least(F.lit(weights.max_score), F.round(raw, 1))
    any_null = reduce(or_, (col(driver).isNull() for driver in drivers))
    return F.when(~any_null, score.cast(SCORE))


def risk_band_key(score: str | Column, cutoffs: tuple[float, ...] = BAND_CUTOFFS) -> Column:
    """1..4 from lowest to highest band; NULL for a NULL score."""
    s = col(score)
    expr = F.when(s.isNull(), F.lit(None).cast("int"))
    for key, bound in enumerate(cutoffs, start=1):
        expr = expr.when(s < F.lit(bound), F.lit(key))
    return expr.otherwise(F.lit(len(cutoffs) + 1))


def band_of_key(key: str | Column) -> Column:
    k = col(key)
    expr = F.when(k.isNull(), F.lit(None).cast("string"))
    for i, band in enumerate(BANDS, start=1):
        expr = expr.when(k == i, F.lit(band))
    return expr


def risk_band(score: str | Column, cutoffs: tuple[float, ...] = BAND_CUTOFFS) -> Column:
    return band_of_key(risk_band_key(score, cutoffs))


def recommended_action(band: str | Column) -> Column:
    b = col(band)
    expr = F.when(b.isNull(), F.lit(None).cast("string"))
    for name in BANDS:
        expr = expr.when(b == name, F.lit(ACTIONS[name]))
    return expr


def is_high_risk(band: str | Column) -> Column:
    return col(band).isin(*HIGH_RISK_BANDS)


# Arrears buckets of days past due: (label, lowest, highest), bounds inclusive,
# in reporting order; NULL days past due fall in 'unknown'.
DPD_BUCKETS = (("0", 0, 0), ("1-29", 1, 29), ("30-59", 30, 59), ("60-89", 60, 89), ("90+", 90, None))
UNKNOWN_BUCKET = "unknown"


def dpd_bucket(days: str = "days_past_due"):
    d = F.col(days)
    expr = F.when(d.isNull(), F.lit(UNKNOWN_BUCKET))
    for label, low, high in DPD_BUCKETS:
        cond = d >= low if high is None else d.between(low, high)
        expr = expr.when(cond, F.lit(label))
    return expr
