"""Run folders: every batch run writes into a fresh folder and is published by a
marker written last, so a failed run never replaces the outputs of the last good one.

Readers resolve the newest published run. Nothing already published is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

MARKER = "_published"


def new_run_id(now: dt.datetime | None = None) -> str:
    """Sortable run ID: UTC time to the microsecond plus a short random suffix."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:6]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def watch_location(spark: SparkSession, root: str, table: str) -> tuple[str, str]:
    """Folder and file-name pattern from which to stream ``<root>/<table>.parquet``.

    A single-file extract is watched in ``root`` through a name pattern; an
    extract written as a folder of part files is watched itself.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    if is_dir(spark, path):
        return path, "*.parquet"
    return root, f"{table}*.parquet"


def run_dir(out_dir: str, run_id: str) -> str:
    return f"{out_dir.rstrip('/')}/runs/{run_id}"


def publish(spark: SparkSession, out_dir: str, run_id: str) -> None:
    """Mark a fully written run as published (a one-row JSON written last)."""
    spark.createDataFrame([(run_id,)], "run_id string").coalesce(1) \
        .write.mode("errorifexists").json(f"{run_dir(out_dir, run_id)}/{MARKER}")


def discard(spark: SparkSession, out_dir: str, run_id: str) -> None:
    """Remove the folder of a run that this process created and did not publish."""
    remove_created(spark, run_dir(out_dir, run_id))


def remove_created(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself created under a fresh name."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def published_runs(spark: SparkSession, out_dir: str) -> list[str]:
    """IDs of published runs, oldest first."""
    fs, jpath = _fs(spark, f"{out_dir.rstrip('/')}/runs")
    if not fs.exists(jpath):
        return []
    ids = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), f"{MARKER}/_SUCCESS")
        if status.isDirectory() and fs.exists(marker):
            ids.append(name)
    return sorted(ids)


def latest_published(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest published run, or None."""
    runs = published_runs(spark, out_dir)
    return run_dir(out_dir, runs[-1]) if runs else None
