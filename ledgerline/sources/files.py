"""CSV, Parquet and JSON readers and sinks used by the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Quoted values may hold commas, line breaks and doubled quotes; a backslash is a character like any other.
CSV_FORMAT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed UTF-8 CSV extract: a file, or a folder of files with the same columns.

    With a schema, columns are found by their name in the header, in whatever order they stand;
    further ones are left out and a missing one raises ``ValueError``. They are read as text and then cast with
    ``try_cast``, so a malformed value becomes NULL instead of failing the scan; without a schema, Spark
    infers the types from the data. Empty text is NULL; text of only spaces stays. A file is read by one task from start
    to end, since a record may span lines, so large extracts should come in many files. Files of a
    folder whose headers differ from the first one's are refused.
    """
    reader = spark.read.options(**CSV_FORMAT).option("multiLine", True).option("enforceSchema", False)
    if schema is None:
        found = reader.option("inferSchema", True).csv(path)
        return found.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if kind == "string" else F.col(f"`{c}`")
                             for c, kind in found.dtypes])
    text = reader.csv(path)
    missing = [f.name for f in schema if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path} has no column named {', '.join(missing)}")
    return text.select([F.nullif(F.col(f.name), F.lit("")).try_cast(f.dataType).alias(f.name) for f in schema])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", rows_per_file: int = 250_000) -> None:
    """Write a headed CSV folder with the frame's column order, in files of at most ``rows_per_file``.

    The limit keeps files small enough for :func:`read_csv`, where one task reads a whole file.

    Text comes back from :func:`read_csv` as it was, outer spaces, quotes, backslashes and line breaks
    included, but for empty text, which comes back as NULL. Timestamps keep their microseconds and offset.
    """
    df.write.mode(mode).options(**CSV_FORMAT, quoteAll=True, timestampFormat=TIMESTAMP_FORMAT,
                                   maxRecordsPerFile=rows_per_file).csv(path)


def write_parquet_tables(frames: dict[str, DataFrame], root: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write each frame to ``<root>/<name>``; returns the written paths by name."""
    paths = {}
    for name, frame in frames.items():
        path = f"{root.rstrip('/')}/{name}"
        frame.write.mode(mode).parquet(path)
        paths[name] = path
    return paths


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as a single JSON object (one part file)."""
    report.coalesce(1).write.mode("errorifexists").json(path)
