"""Global ranks computed in parallel.

A window with no PARTITION BY runs in a single task. Instead, rows are range
partitioned on the full order, numbered inside each partition, and shifted by the
row count of all earlier partitions (a table with one row per partition). The
numbered frame is written to the shared folder first, so both passes see the
same numbering even if a task is re-run elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.lineage import materialize

_ID = "_ord_id"
_PART = "_ord_part"
_OFFSET = "_ord_offset"


def range_partitioned(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range partition on ``order``; without an explicit count, adaptive execution sizes the
    partitions (it only merges neighbouring ranges, so the global order is kept)."""
    return df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)


def ordinal_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                 partitions: int | None = None) -> DataFrame:
    """Number the rows 1..N in ``order`` (which should be a total order).

    Equivalent to ``row_number() OVER (ORDER BY order)`` but without funnelling
    the data through one task.
    """
    numbered = materialize(range_partitioned(df, order, partitions)
                           .sortWithinPartitions(*order)
                           .withColumn(_ID, F.monotonically_increasing_id()), "ordinal")
    part = F.shiftright(F.col(_ID), 33)
    counts = numbered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global window over it is cheap and bounded.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = F.col(_ID) - F.shiftleft(F.shiftright(F.col(_ID), 33), 33)
    return (numbered.withColumn(_PART, part)
            .join(F.broadcast(offsets), _PART)
            .withColumn(name, (F.col(_OFFSET) + local + 1).cast("long"))
            .drop(_ID, _PART, _OFFSET))


def value_domain(df: DataFrame, value: str) -> int | None:
    """How many distinct values the column's type allows, when the type bounds it.

    A decimal(p, s) holds at most 2 * 10^p - 1 values (a decimal(5,1) score:
    199,999); small integer types are bounded by their width.
    """
    dtype = df.schema[value].dataType
    if isinstance(dtype, T.DecimalType):
        return 2 * 10 ** dtype.precision - 1
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return 2 ** (8 * (1 if isinstance(dtype, T.ByteType) else 2))
    return None


def dense_rank(df: DataFrame, value: str, descending: bool = True, name: str = "dense_rank",
               max_distinct: int | None = None) -> DataFrame:
    """``dense_rank() OVER (ORDER BY value)``: rank the distinct values, join back.

    When the column's type bounds its distinct values to at most ``max_distinct``
    (see :func:`value_domain`), the distinct values are numbered by one window over
    that bounded table and broadcast back, so a value shared by many rows never
    concentrates in one task. Otherwise they are numbered with
    :func:`ordinal_rank` and joined back.
    """
    distinct = df.select(value).filter(F.col(value).isNotNull()).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    domain = value_domain(df, value)
    if max_distinct is not None and domain is not None and domain <= max_distinct:
        ranked = F.broadcast(distinct.select(value, F.row_number().over(Window.orderBy(order)).cast("long").alias(name)))
    else:
        ranked = ordinal_rank(distinct, [order], name)
    return df.join(ranked, value, "left")


def ntile_from_rank(rank: str | Column, total: str | Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based ordinal and the row count.

    The first ``total mod buckets`` buckets hold one row more than the rest; with
    fewer rows than buckets every row is its own bucket.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    m = n - q * buckets
    big = m * (q + 1)
    first = F.floor((r - 1) / (q + 1)) + 1
    rest = m + F.floor(F.try_divide(r - 1 - big, q)) + 1
    return F.when(r <= big, first).otherwise(rest).cast("int")


def with_row_count(df: DataFrame, name: str = "_total") -> DataFrame:
    """Attach the frame's row count to every row (counted once, added as a literal)."""
    total = df.count()
    return df.withColumn(name, F.lit(total).cast("long"))
