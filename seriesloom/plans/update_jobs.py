"""Jobs that keep a fitted corpus up to date: each function takes (spark, data_dir)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.refit import FIT, first_fit, update_fits
from .common import input_root, lines

CUTOFF = datetime(2026, 3, 24, tzinfo=timezone.utc)


def incremental_fit_update(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Fits of the lines landed before ``cutoff``, brought up to date with the later ones.

    ``refit`` tells which n-grams were fitted again. The fits equal those of all lines
    at once.
    """
    root = f"{input_root(spark, data_dir)}/updates/{cutoff:%Y%m%dT%H%M%S}"
    delivered, late = lines(spark, data_dir), F.col("landed_at") >= F.lit(cutoff)
    before = first_fit(delivered.where(~late), f"{root}/before")
    after, _ = update_fits(before, delivered.where(late), f"{root}/after")
    return after.fits.select(*FIT, "refit")
