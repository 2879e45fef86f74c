"""Table storage below the shared work folder.

Writes never delete or replace earlier data. Each write goes to a fresh
attempt folder ``v=<token>``; a table is complete once Spark's ``_SUCCESS``
marker is there, and readers take the newest complete attempt. A crash in the
middle of a write therefore leaves an incomplete attempt that no reader sees,
and a rerun simply writes the next attempt.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_token


_building: dict[str, threading.RLock] = defaultdict(threading.RLock)


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def latest_complete(spark: SparkSession, table_dir: str) -> str | None:
    """Newest ``v=`` attempt below ``table_dir`` that finished writing."""
    fs, jpath = file_system(spark, table_dir)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v=") and is_complete(spark, f"{table_dir}/{name}"):
            return f"{table_dir}/{name}"
    return None


def data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """path and length of every data file below ``paths``; markers and checksums are left out.

    Spark lists the folders, many at a time, and reads no contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length")


def data_size_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all data files below ``path``."""
    return data_files(spark, path).agg(F.sum("length")).first()[0] or 0


def write_attempt(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Write ``df`` as a new attempt of ``table_dir``; returns the attempt path."""
    path = f"{table_dir.rstrip('/')}/v={new_token()}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def load_or_create(
    spark: SparkSession,
    table_dir: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Read the table if a complete attempt exists, else build, write and read it.

    Reading back what was written also cuts the lineage: later stages start
    from the stored files, not from the plan that made them. Of several threads
    of one session that need the table, one builds it and the others wait. Two
    applications that start together may both build it; both copies are whole.
    """
    with _building[table_dir]:
        found = latest_complete(spark, table_dir)
        if found is None:
            found = write_attempt(build(), table_dir, partition_by=partition_by)
    return spark.read.parquet(found)


def write_and_read(
    spark: SparkSession, df: DataFrame, table_dir: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as a new attempt and return the stored rows."""
    return spark.read.parquet(write_attempt(df, table_dir, partition_by=partition_by))
