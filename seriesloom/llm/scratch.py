"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_token, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and return the stored rows.

    Cuts the lineage, so that a lost executor costs a read of the files and
    not a rerun of everything before. The folder stays until its owner clears
    the work folder, as the returned rows are read lazily.
    """
    path = work_dir(df.sparkSession, "llm", f"{name}-{new_token()}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
