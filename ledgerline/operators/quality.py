"""Data-quality checks: orphans, constraint rules and gates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphans(child: DataFrame, parent_keys: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key exactly."""
    parents = parent_keys.select(F.col(parent_key).alias(child_key)).distinct()
    return child.filter(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")


def orphan_count(child: DataFrame, parent_keys: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """One row: ``child_rows`` and ``orphan_rows`` for one foreign key.

    The child is first reduced to one row per key with its row count (combined
    map-side), so a key shared by a third of all rows costs no more than any other.
    """
    per_key = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent_keys.select(F.col(parent_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    matched = per_key.join(parents.withColumn("_known", F.lit(True)), "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_known").isNull()
    return matched.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
                       F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"))


@dataclass(frozen=True)
class Rule:
    """A named row-level breach condition; violations count the rows where it holds."""

    name: str
    breach: Column


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One ``(rule, violations)`` row per rule, from a single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.coalesce(r.breach, F.lit(False))).alias(f"_r{i}") for i, r in enumerate(rules)])
    pairs = ", ".join(f"'{r.name}', _r{i}" for i, r in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)") \
        .select("rule", F.col("violations").cast("long"))


def not_null_rule(column: str) -> Rule:
    return Rule(f"not_null_{column}", F.col(column).isNull())


def max_length_rule(column: str, limit: int) -> Rule:
    """Values longer than ``limit`` Unicode characters; NULL does not count."""
    return Rule(f"length_{column}", F.char_length(F.col(column)) > limit)


def inject_defects(df: DataFrame, duplicate: Column | None = None, seq: str | None = None, seq_shift: int = 0,
                   blank: tuple[str, Column] | None = None, blank_key: tuple[str, Column] | None = None,
                   blank_value: str = "") -> DataFrame:
    """Plant known defects into a copy of ``df`` to prove the cleaning controls fire.

    ``duplicate``: rows matching it are appended again (with ``seq`` raised by
    ``seq_shift`` so the copy arrives later). ``blank``: ``(column, predicate)``
    sets the column to ``blank_value`` where the predicate holds. ``blank_key``:
    ``(column, predicate)`` appends copies of matching rows with the key blanked.
    Rows are chosen by predicate, never at random, so the planted count is known.
    """
    out = df
    if blank is not None:
        column, where = blank
        out = out.withColumn(column, F.when(where, F.lit(blank_value)).otherwise(F.col(column)))
    extra = []
    if duplicate is not None:
        copies = df.filter(duplicate)
        if seq:
            copies = copies.withColumn(seq, F.col(seq) + F.lit(seq_shift))
        extra.append(copies)
    if blank_key is not None:
        column, where = blank_key
        extra.append(df.filter(where).withColumn(column, F.lit(blank_value)))
    for part in extra:
        out = out.unionByName(part)
    return out
