"""Distribution reports over the final table, as small result tables for plots.

Each function takes (spark, data_dir). Exact quartiles are found without
gathering a group into one task: rows are ranked globally (range-sorted,
see ``functions.ranking``) by (group, error), and only the few rows at the
interpolation positions are picked out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from .common import fit_scores

HIST_WIDTH = 0.05
HIST_BINS = 29
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = fit_scores(spark, data_dir)
    return fit.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rmse").alias("n_scored"),
        F.min("rmse").alias("min_rmse"),
        F.max("rmse").alias("max_rmse"),
        F.avg("rmse").alias("avg_rmse"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )


def exact_quartiles(scored: DataFrame, group: str, value: str) -> DataFrame:
    """q1, median, q3 per group by linear interpolation at (n-1)*p (0-based)."""
    sizes = scored.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    # One row per group: the offset of each group in the global order.
    offsets = sizes.withColumn(
        "offset",
        F.coalesce(
            F.sum("n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    ranked = global_rank(scored.select(group, value), [F.col(group), F.col(value)], "_g", start=0)
    local = ranked.join(F.broadcast(offsets), group).withColumn("_i", F.col("_g") - F.col("offset"))
    picks = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        frac = pos - lo
        v_lo = F.max(F.when(F.col("_i") == lo, F.col(value)))
        v_hi = F.max(F.when(F.col("_i") == hi, F.col(value)))
        picks.append((name, v_lo, v_hi, F.first(frac)))
    needed = F.lit(False)
    for p in (0.25, 0.5, 0.75):
        pos = (F.col("n") - 1) * F.lit(p)
        needed = needed | (F.col("_i") == F.floor(pos)) | (F.col("_i") == F.ceil(pos))
    near = local.where(needed)
    agg = near.groupBy(group, "n").agg(
        *[lo.alias(f"{n}_lo") for n, lo, _, _ in picks],
        *[hi.alias(f"{n}_hi") for n, _, hi, _ in picks],
        *[fr.alias(f"{n}_fr") for n, _, _, fr in picks],
    )
    return agg.select(
        group,
        "n",
        *[
            (F.col(f"{n}_lo") + F.col(f"{n}_fr") * (F.col(f"{n}_hi") - F.col(f"{n}_lo"))).alias(n)
            for n, _, _, _ in picks
        ],
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of the error per n-gram order, whiskers at 1.5 IQR."""
    scored = fit_scores(spark, data_dir).where(F.col("rmse").isNotNull()).select(
        F.col("n_tokens").cast("int").alias("n_tokens"), "rmse"
    )
    quart = exact_quartiles(scored, "n_tokens", "rmse").withColumn(
        "iqr", F.col("q3") - F.col("q1")
    )
    low = F.col("q1") - 1.5 * F.col("iqr")
    high = F.col("q3") + 1.5 * F.col("iqr")
    # The quartile table has one row per order: a proven small broadcast.
    whiskers = (
        scored.join(F.broadcast(quart), "n_tokens")
        .groupBy("n_tokens")
        .agg(
            F.min(F.when(F.col("rmse") >= low, F.col("rmse"))).alias("whisker_low"),
            F.max(F.when(F.col("rmse") <= high, F.col("rmse"))).alias("whisker_high"),
            F.sum(((F.col("rmse") < low) | (F.col("rmse") > high)).cast("long")).alias("n_outliers"),
        )
    )
    return quart.join(whiskers, "n_tokens").select(
        "n_tokens", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
    )


def rmse_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of errors in 29 bins of width 0.05 (the last one open-ended)."""
    counts = (
        fit_scores(spark, data_dir)
        .where(F.col("rmse").isNotNull())
        .select(F.least(F.floor(F.col("rmse") / HIST_WIDTH), F.lit(HIST_BINS - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    bins = spark.range(HIST_BINS).select(F.col("id").cast("int").alias("bin"))
    return (
        bins.join(counts, "bin", "left")
        .select(
            "bin",
            (F.col("bin") * F.lit(HIST_WIDTH)).alias("lower"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
    )


def sum_rmse_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error by order of magnitude of the n-gram total."""
    fit = fit_scores(spark, data_dir).where(F.col("rmse").isNotNull() & (F.col("total") > 0))
    return fit.groupBy(F.floor(F.log10("total")).cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rmse").alias("avg_rmse"),
        F.min("rmse").alias("min_rmse"),
        F.max("rmse").alias("max_rmse"),
    )


def rmse_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error percentiles in one pass with a bounded sketch (rank error <= 0.01%)."""
    fit = fit_scores(spark, data_dir).where(F.col("rmse").isNotNull())
    values = fit.agg(F.percentile_approx("rmse", QUANTILES, 10000).alias("v"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("v").alias("value")))
    )
