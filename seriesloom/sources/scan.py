"""Helpers for the first stage after a table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame

SCAN_PARTITIONS_CONF = "seriesloom.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the scanned rows out to the number of partitions that the session asks for.

    Parsing is bound by CPU, and a file with one row group is read by one task.
    Sessions for trials on small files set ``seriesloom.scan.partitions``. By
    default it isn't set, and rows stay where they were read.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(wanted)) if wanted else df
