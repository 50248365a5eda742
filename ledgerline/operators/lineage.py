"""Lineage cuts through written tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import shared_dir
from ledgerline.sources.runs import remove_created

_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    One job computes the frame exactly once; later branches read the files, so a
    lost executor costs a re-read instead of a recomputation, and values that
    depend on partitioning (such as numbering inside range partitions) stay fixed.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/materialized/{label}-{uuid.uuid4().hex}"
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove what :func:`materialize` writes inside the block when the block ends.

    For jobs that have written or collected all their results by then; frames built on the
    removed tables can no longer be read.
    """
    paths: list[str] = []
    token = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(token)
        for path in paths:
            remove_created(spark, path)
