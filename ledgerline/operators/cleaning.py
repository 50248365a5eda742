"""Cleaning operators: blank keys, first-arrival deduplication, category and date repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import has_key, impute_blank, parse_iso_date


def reject_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is not NULL and not only spaces; the key stays untrimmed."""
    return df.filter(has_key(key))


def keep_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "min",
                  count_name: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest (``keep='min'``) or largest order.

    Written as a grouped ``min``/``max`` over a struct that leads with the order
    columns, so Spark combines rows map-side before the shuffle on the key and no
    group is ever collected into one task. Rows tied on the whole order must be
    copies of each other (as ``ingest_seq`` guarantees for the extracts).
    ``count_name`` adds the number of input rows per key.
    """
    keys, order = list(keys), list(order)
    others = [c for c in df.columns if c not in keys and c not in order]
    pick = F.min if keep == "min" else F.max
    aggs = [pick(F.struct(*order, *others)).alias("_best")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_name] if count_name else []
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + others], *extra) \
        .select(*df.columns, *extra)


def first_arrival(df: DataFrame, key: str = "transaction_id", seq: str = "ingest_seq",
                  count_name: str | None = None) -> DataFrame:
    """The first-arrived (smallest ``seq``) row per key; exact copies count once.

    Most keys have a single row, so combining rows before the shuffle would only sort whole input splits in memory.
    """
    return keep_by_order(df.repartition(key), [key], [seq], "min", count_name)


def last_delivery(df: DataFrame, keys: Sequence[str], seq: str = "ingest_seq") -> DataFrame:
    """The last-delivered (largest ``seq``) row per key, NULL values included."""
    return keep_by_order(df, keys, [seq], "max")


def impute_category(df: DataFrame, column: str = "category", flag: str | None = None) -> DataFrame:
    """Trim the category; NULL or empty becomes ``Unclassified``; optional flag column."""
    out = df
    if flag:
        out = out.withColumn(flag, F.nullif(F.trim(F.col(column)), F.lit("")).isNull())
    return out.withColumn(column, impute_blank(column))


def standardise_date(df: DataFrame, column: str = "transaction_date", raw: str | None = None) -> DataFrame:
    """Parse ``yyyy-MM-dd`` text into a date (NULL when not a real ISO day)."""
    out = df.withColumn(raw, F.col(column)) if raw else df
    return out.withColumn(column, parse_iso_date(column))


def clean_transactions(tx: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver transactions: first-arrived row per ID, typed date, imputed category.

    ``columns`` limits the raw columns carried through the deduplication (it must
    include ``transaction_id`` and ``ingest_seq``); reversed rows are kept.
    """
    src = tx.select(*columns) if columns else tx
    out = first_arrival(src)
    if "transaction_date" in out.columns:
        out = standardise_date(out)
    if "category" in out.columns:
        out = impute_category(out)
    return out


def posted(tx: DataFrame) -> DataFrame:
    """Transactions that count as movements: not reversed."""
    return tx.filter(F.col("is_reversed") == 0)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Keys occurring in two or more rows, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))
