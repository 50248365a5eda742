"""Joins against small mapping tables whose keys are few and heavily shared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Mapping tables at or under this many rows are broadcast; the size is measured,
# not assumed.
BROADCAST_ROW_LIMIT = 1_000_000


def join_mapping(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                 row_limit: int = BROADCAST_ROW_LIMIT, salts: int = 64,
                 salt_from: Sequence[str] | None = None) -> DataFrame:
    """Join ``big`` to a mapping table keyed by low-cardinality columns.

    A join key such as a region has only a handful of values, so a shuffle join
    would put a whole region in one task. The mapping is counted first: when it is
    under ``row_limit`` rows it is broadcast; otherwise both sides are salted, the
    mapping replicated once per salt and each big row sent to one salt chosen by a
    hash of ``salt_from`` (default: all of its columns), spreading every key over
    ``salts`` tasks.
    """
    on = list(on)
    if small.count() <= row_limit:
        return big.join(F.broadcast(small), on, how)
    spread = salt_from or big.columns
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
