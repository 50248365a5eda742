"""Running sums per key that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.lineage import materialize
from ledgerline.operators.ranking import range_partitioned

_PART = "_rs_part"


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str,
                start: DataFrame | None = None, start_value: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """``start + sum(value) OVER (PARTITION BY keys ORDER BY order ROWS UNBOUNDED PRECEDING)``.

    ``order`` must make rows unique within a key. A window partitioned by the key
    would put a key holding a third of all rows into one task. Instead rows are
    range partitioned on (keys, order), which splits a large key across many
    partitions; each (partition, key) chunk is summed, every chunk's offset is the
    sum of the same key's earlier chunks (a table bounded by partitions x keys),
    and the running sum inside a chunk is a window over at most one partition.

    With ``start`` (a frame with ``keys`` and ``start_value``) the sum starts from
    that value and keys missing from ``start`` are dropped.
    """
    keys, order = list(keys), list(order)
    sort = [F.col(c).asc() for c in keys + order]
    ranged = materialize(range_partitioned(df, sort, partitions).withColumn(_PART, F.spark_partition_id()),
                         "running_sum")
    chunks = ranged.groupBy(_PART, *keys).agg(F.sum(value).alias("_chunk"))
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(_PART, *keys, F.coalesce(F.sum("_chunk").over(earlier), F.lit(0)).alias("_before"))
    if start is not None:
        offsets = offsets.join(start.select(*keys, F.col(start_value).alias("_start")), keys) \
            .withColumn("_before", F.col("_start") + F.col("_before")).drop("_start")
    local = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(offsets, [_PART, *keys])
            .withColumn(name, F.col("_before") + F.sum(value).over(local))
            .drop(_PART, "_before"))
