"""Positions and compact ids of rows, computed without one big task.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task. The helpers here number rows inside sorted partitions instead:
the partitions are stored, counted (one small number per partition), and a
row's number is the rows of all earlier partitions plus its index inside its
own. Only the per-partition counts reach the driver.

* ``global_rank``: position in a total order. Rows are range-partitioned and
  sorted by the order first, so the number is the true rank.
* ``ordered_ids``: the same number as a stable id of a stored table. It depends
  on the rows alone, not on how they were partitioned, so tables built apart
  from the same input agree.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_token, work_dir

_LOCAL_MASK = (1 << 33) - 1


def _tag(df: DataFrame) -> DataFrame:
    """Add the partition number and the row index inside the partition."""
    return df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))
    )


def _number(tagged: DataFrame, col: str, start: int) -> DataFrame:
    """``col`` = rows of earlier partitions + index inside the partition + start.

    The offsets table has one row per non-empty partition, a size bounded by
    the partition count, so it is broadcast; the broadcast join keeps the
    partitioning and order of the stored rows.
    """
    spark = tagged.sparkSession
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    running = 0
    offsets = []
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["n"]
    if not offsets:
        return tagged.withColumn(col, F.lit(None).cast("bigint")).drop("_part", "_local")
    table = spark.createDataFrame(offsets, "_part int, _base bigint")
    return (
        tagged.join(F.broadcast(table), "_part")
        .withColumn(col, F.col("_base") + F.col("_local") + F.lit(start))
        .drop("_part", "_local", "_base")
    )


def global_rank(
    df: DataFrame,
    order: list[Column],
    rank_col: str = "rank",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: position of each row in ``order`` (from ``start``).

    ``order`` must be a total order (ties broken by a unique column) for the
    ranks to be unique and stable. The sorted rows are checkpointed into the
    session's checkpoint folder so that the counts and the ranks come from the
    same stored partitions, and the result keeps the range partitioning: its
    partitions are in rank order. The rows are persisted while the checkpoint
    is written, so the input plan runs once for the sort (besides the range
    sample) instead of once more for the checkpoint file.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = _tag(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    sorted_rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = sorted_rows.checkpoint(eager=True)
    finally:
        sorted_rows.unpersist()
    return _number(tagged, rank_col, start)


def ordered_ids(df: DataFrame, order: list[Column], id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col``: each row's position in ``order``, dense from ``start``.

    ``order`` must be a total order. The tagged rows are written once to a
    fresh folder below the shared work folder and read back, which cuts the
    lineage; the ids are computed from that stored copy. Sorting by range reads ``df``
    twice, so costly columns are better added to the result.
    """
    spark = df.sparkSession
    path = work_dir(spark, "staging", new_token())
    _tag(df.repartitionByRange(*order).sortWithinPartitions(*order)).write.mode("errorifexists").parquet(path)
    return _number(spark.read.parquet(path), id_col, start)


def row_at(df: DataFrame, order: list[Column], position: int) -> DataFrame:
    """The row at 0-based ``position`` of ``order``, or no row.

    Only the partition holding that position is read after the counts.
    """
    ranked = global_rank(df, order, rank_col="_ordinal", start=0)
    return ranked.where(F.col("_ordinal") == position)
