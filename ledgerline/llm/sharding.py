"""Weighted rendezvous sharding of records by a stable key.

Each record draws one score per shard from a hash of (key, shard) and goes to the
shard with the best score. Adding a shard adds one more draw, so a record either
stays or moves to the new shard; nothing moves between the old ones. With weights,
a shard receives rows in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard (0-based int) that wins ``key``; ``weights`` holds one positive weight per shard.

    A record scores ``weight / -ln(u)`` on each shard, where ``u`` in (0, 1) comes
    from a 64-bit hash of key and shard number. Equal scores go to the higher shard.
    A NULL key is a key like any other. The expression needs no shuffle.
    """
    if not weights or any(w <= 0 for w in weights):
        raise ValueError("weights must hold at least one shard, each with a positive weight")
    key = F.col(key) if isinstance(key, str) else key
    draws = []
    for shard, weight in enumerate(weights):
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(2 ** 53)
        draws.append(F.struct((F.lit(float(weight)) / -F.log(u)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within_shards(records: DataFrame, shard: str, order: Sequence[str], name: str = "slot",
                         bins: int = 1024) -> DataFrame:
    """Number the rows of each shard 0, 1, 2 ... without a gap, in parallel.

    A shard is cut into ``bins`` by a hash of ``order``; rows are numbered inside
    their bin and shifted by the rows of the shard's earlier bins. Rows that agree in
    all columns are counted before the shuffle and spread out again afterwards, so a
    record repeated millions of times costs one row. The numbering depends on the
    data alone. ``records`` should hold narrow columns only.
    """
    columns = records.columns
    if {"_copies", "_bin", "_first", "_before"} & set(columns):
        raise ValueError("columns named _copies, _bin, _first or _before are reserved here")
    packed = (records.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_bin", F.pmod(F.xxhash64(*order), F.lit(bins)).cast("int")))
    sizes = packed.groupBy(shard, "_bin").agg(F.sum("_copies").alias("_rows"))
    earlier = Window.partitionBy(shard).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_bin", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    inside = (Window.partitionBy(shard, "_bin").orderBy(*columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    # At most shards x bins rows, so the table of starts is small whatever the input.
    return (packed.withColumn("_before", F.coalesce(F.sum("_copies").over(inside), F.lit(0)))
            .join(F.broadcast(starts), [shard, "_bin"])
            .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
            .select(*columns, (F.col("_first") + F.col("_before") + F.col("_copy")).cast("long").alias(name)))


def assign_shards(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row on one of ``shards`` equal shards by its key.

    Returns the key, ``size`` (UTF-8 bytes of the text plus an 8-byte record header;
    a NULL text has none), ``text_crc32``, ``shard``, its ``slot`` in the shard and
    ``grown_shard``, the shard once there is one more. Repeated keys share a shard;
    an empty table gives an empty result.
    """
    data = F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))
    placed = documents.select(
        F.col(key), (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        rendezvous_shard(key, [1.0] * shards).alias("shard"),
        rendezvous_shard(key, [1.0] * (shards + 1)).alias("grown_shard"))
    return number_within_shards(placed, "shard", [key, "text_crc32"])
