"""Approximate nearest neighbours from shifted Hilbert orderings.

Vectors are projected to a few dimensions many times over, each time onto other
random directions and with another shift of the grid. Every projection orders all
vectors along a Hilbert curve, and each ordering is cut into ranges of equal size.
A query is compared with its own range and the two next to it, on every curve;
what the curves find is merged and ranked by the exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.hilbert import hilbert_key
from ledgerline.operators.lineage import materialize


# Cosines that agree to so many digits are ties: vectors of one direction but other lengths differ only by rounding.
TIE_DIGITS = 12


@dataclass(frozen=True)
class CurveSettings:
    """``curves`` orderings of ``dimensions`` projected axes, each cut into ``ranges`` ranges.

    A query sees 3 / ``ranges`` of each ordering, so recall depends on the number of
    curves and ranges and not on the number of vectors. Ranges hold at least
    ``least_rows`` vectors; the projections' scales and the range borders are fitted
    on at most ``sample_rows`` vectors.
    """

    curves: int = 24
    ranges: int = 50
    dimensions: int = 6
    bits: int = 10
    least_rows: int = 100
    sample_rows: int = 20_000
    block_rows: int = 20_000
    seed: int = 7


class HilbertOrderings:
    """The fitted orderings: maps vectors to their range on every curve."""

    def __init__(self, sample: np.ndarray, ranges: int, settings: CurveSettings):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        width = sample.shape[1]
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.axes, self.grids, self.shifts, self.borders = [], [], [], []
        for _ in range(settings.curves):
            axes = np.linalg.qr(rng.normal(size=(width, min(width, settings.dimensions))))[0]
            self.axes.append(axes)
            self.grids.append(np.quantile(unit @ axes, np.linspace(0, 1, 129), axis=0))
            self.shifts.append(rng.random(axes.shape[1]))
            keys = np.sort(self._keys(unit, len(self.axes) - 1))
            self.borders.append(keys[np.arange(1, ranges) * len(keys) // ranges])

    def _keys(self, unit: np.ndarray, curve: int) -> np.ndarray:
        bits = self.settings.bits
        projected, grid = unit @ self.axes[curve], self.grids[curve]
        level = np.linspace(0, 1, len(grid))
        share = np.stack([np.interp(projected[:, i], grid[:, i], level) for i in range(projected.shape[1])], axis=1)
        cells = (0.75 * share + 0.25 * self.shifts[curve]) * (1 << bits)
        return hilbert_key(np.minimum(cells.astype(np.int64), (1 << bits) - 1), bits)

    def ranges_of(self, vectors: np.ndarray) -> np.ndarray:
        """One column per curve: the range each vector falls into."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.stack([np.searchsorted(border, self._keys(unit, curve), side="right")
                         for curve, border in enumerate(self.borders)], axis=1)


def _usable(vector: str) -> Column:
    """Vectors that have a direction: not NULL, every component finite, not all zero."""
    v = F.col(vector)
    broken = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & (F.size(v) > 0) & ~broken & F.exists(v, lambda x: x != 0)


def _nearest_columns(score: np.ndarray, top: int) -> np.ndarray:
    """The columns of the ``top`` largest values of each row; of equal ones those further left."""
    last = -np.partition(-score, top - 1, axis=1)[:, top - 1:top]
    above, equal = score > last, score == last
    chosen = above | (equal & (np.cumsum(equal, axis=1) <= top - above.sum(axis=1, keepdims=True)))
    return np.nonzero(chosen)[1].reshape(len(score), top)


def _rank_block(keep: int):
    """Compare the queries of one block with its vectors; the best ``keep`` vectors of each query."""
    def rank(block: pd.DataFrame) -> pd.DataFrame:
        # In the order of their ids, so that the first of several equally near vectors has the smallest id.
        asks, rows = block[block["query"]], block[~block["query"]].sort_values("head")
        out = {"head": [], "found": [], "ids": [], "score": []}
        if len(asks) and len(rows):
            matrix = np.stack(rows["vector"].to_numpy()).astype(np.float64)
            matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
            found, ids = rows["head"].to_numpy(), rows["ids"].to_numpy()
            ask_heads, ask_vectors = asks["head"].to_numpy(), asks["vector"].to_numpy()
            for start in range(0, len(asks), 256):
                part = np.stack(ask_vectors[start:start + 256]).astype(np.float64)
                score = (part / np.linalg.norm(part, axis=1, keepdims=True)) @ matrix.T
                top = min(keep, score.shape[1])
                best = _nearest_columns(np.round(score, TIE_DIGITS), top)
                out["head"].append(np.repeat(ask_heads[start:start + 256], top))
                out["found"].append(found[best].ravel())
                out["ids"].append(ids[best].ravel())
                out["score"].append(np.take_along_axis(score, best, axis=1).ravel())
        # Lists stay Python objects: Arrow can't convert an array of arrays of equal length, or an empty one.
        return pd.DataFrame({name: pd.Series([x for p in parts for x in p], dtype=object) if name == "ids"
                             else np.concatenate(parts) if parts else np.zeros(0) for name, parts in out.items()})
    return rank


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
            settings: CurveSettings = CurveSettings()) -> DataFrame:
    """The ``k`` nearest vectors (largest cosine) of every query row, against all rows.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller id;
    a query with fewer than ``k`` other vectors gets them all. Vectors that are NULL,
    zero, or hold NULL or non-finite components take no part, nor do rows without a key. Vectors
    with different numbers of components can't be compared, so each number has a search of its own.
    Equal vectors travel as one row with their ``k + 1`` smallest ids, so a vector shared by many rows costs
    no more than another. Cosines that differ only by rounding are ties.
    """
    usable = materialize(vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"),
                                        F.coalesce(is_query, F.lit(False)).alias("query"))
                         .filter(F.col("id").isNotNull() & _usable("vector")), "vectors")
    sizes = usable.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("query").alias("queries"))
    found = [_nearest_of_width(usable.filter(F.size("vector") == r["width"]), r["rows"], k, settings)
             for r in sizes.filter("queries > 0").collect()]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)


def _nearest_of_width(usable: DataFrame, total: int, k: int, settings: CurveSettings) -> DataFrame:
    """:func:`nearest` for ``total`` usable vectors of the same length."""
    sample = (usable.select("vector").orderBy(F.xxhash64("id"), "id").limit(settings.sample_rows)
              .toPandas()["vector"].to_list())
    ranges = max(1, min(settings.ranges, total // settings.least_rows))
    index = HilbertOrderings(np.stack(sample).astype(np.float64), ranges, settings)

    @F.pandas_udf("array<int>")
    def on_curves(column: pd.Series) -> pd.Series:
        if column.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list(index.ranges_of(np.stack(column.to_numpy()).astype(np.float64)).astype(np.int32)))

    order = Window.partitionBy("vector").orderBy("id")
    rows = (usable.select("id", "vector").distinct().withColumn("_n", F.row_number().over(order))
            .filter(F.col("_n") <= k + 1).groupBy("vector")
            .agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("head", F.col("ids")[0]))
    asking = usable.filter("query").select("id", "vector").distinct()
    asks = asking.groupBy("vector").agg(F.min("id").alias("head"))

    # Blocks keep every task's share bounded: a range's vectors are dealt over row blocks,
    # its queries over query blocks, and each pair of blocks is compared once.
    row_blocks = -(-total // (ranges * settings.block_rows))
    ask_blocks = -(-3 * asks.count() // (ranges * settings.block_rows)) or 1
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    placed_rows = (rows.select("head", "ids", "vector", F.posexplode(on_curves("vector")).alias("curve", "range"))
                   .withColumn("row_block", F.pmod(F.xxhash64("head"), F.lit(row_blocks)).cast("int"))
                   .withColumn("ask_block", F.explode(every(ask_blocks))).withColumn("query", F.lit(False)))
    near = F.sequence(F.greatest(F.col("at") - 1, F.lit(0)), F.least(F.col("at") + 1, F.lit(ranges - 1)))
    placed_asks = (asks.select("head", F.lit(None).cast("array<long>").alias("ids"), "vector",
                               F.posexplode(on_curves("vector")).alias("curve", "at"))
                   .select("head", "ids", "vector", "curve", F.explode(near).alias("range"))
                   .withColumn("row_block", F.explode(every(row_blocks)))
                   .withColumn("ask_block", F.pmod(F.xxhash64("head"), F.lit(ask_blocks)).cast("int"))
                   .withColumn("query", F.lit(True)))
    found = (placed_rows.unionByName(placed_asks).groupBy("curve", "range", "row_block", "ask_block")
             .applyInPandas(_rank_block(k + 1), "head long, found long, ids array<long>, score double"))

    nearness = F.round("score", TIE_DIGITS).desc()
    best = Window.partitionBy("head").orderBy(nearness, "vec_id")
    merged = (found.groupBy("head", "found").agg(F.max("score").alias("score"), F.any_value("ids").alias("ids"))
              .select("head", F.explode("ids").alias("vec_id"), "score")
              .withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= k + 1).drop("_n"))
    own = Window.partitionBy("query_id", "head").orderBy(nearness, "vec_id")
    return (asking.join(asks, "vector").select(F.col("id").alias("query_id"), "head").join(merged, "head")
            .filter(F.col("vec_id") != F.col("query_id")).withColumn("rank", F.row_number().over(own))
            .filter(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").cast("long"), "score"))
