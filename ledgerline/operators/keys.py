"""Dense, repeatable surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import ordinal_rank


def with_surrogate_key(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Number rows 1..N by ``order_by`` ascending (binary string order for text).

    The rows must be unique on ``order_by``; the key then depends only on the data,
    never on partitioning, so every run over the same input gives the same keys.
    """
    return ordinal_rank(df, [F.col(c).asc() for c in order_by], name)
