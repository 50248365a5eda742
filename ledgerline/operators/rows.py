"""Helpers for one-row results such as reports, gates and scalar totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Place the columns of one-row aggregates next to each other in a single row.

    Every input must be a global aggregate (exactly one row); they are matched on
    a constant key, so the result has one row too.
    """
    keyed = [f.withColumn("_one_row", F.lit(0)) for f in frames]
    out = keyed[0]
    for frame in keyed[1:]:
        out = out.join(F.broadcast(frame), "_one_row")
    return out.drop("_one_row")


def scalar(df: DataFrame, expr: Column):
    """Evaluate one aggregate expression and return the value to the driver (one number)."""
    return df.agg(expr.alias("_v")).first()["_v"]
