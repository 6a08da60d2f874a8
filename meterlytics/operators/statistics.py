"""Summary statistics, quantiles and histograms of active power.

Everything here is a hash or object-hash aggregation with partial
(map-side) aggregation: sums, moments and quantile sketches are merged across
tasks, so no group - not even a meter holding a large share of the rows - is
ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlytics import settings

TARGET = settings.TARGET

# percentile_approx accuracy: its rank error is at most n / accuracy.
SUMMARY_ACCURACY = 50_000
GROUP_ACCURACY = 10_000


def headline_columns(value: str = TARGET):
    v = F.col(value)
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total_power"),
        F.avg(v).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.stddev_samp(v).alias("stddev"),
    ]


def headline_stats(featured: DataFrame, value: str = TARGET, by: Sequence[str] = ()) -> DataFrame:
    """Row count, plain sum (0 when empty), mean, min, max and sample stddev.

    ``total_power`` sums kW readings; it is not energy. With ``by`` the same
    statistics are computed per group.
    """
    cols = headline_columns(value)
    return featured.groupBy(*by).agg(*cols) if by else featured.agg(*cols)


def summary_table(featured: DataFrame, value: str = TARGET, accuracy: int = SUMMARY_ACCURACY) -> DataFrame:
    """count, mean, stddev, min, q25, q50, q75, max as typed columns.

    Quartiles are approximate (rank error at most n / accuracy) and always a
    value that occurs in the data; the other statistics are exact.
    """
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return featured.agg(
        F.count(F.lit(1)).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"),
    ).select("count", "mean", "stddev", "min",
             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max")


def approx_quantiles(featured: DataFrame, by: Sequence[str], probs: dict[str, float],
                     value: str = TARGET, accuracy: int = GROUP_ACCURACY) -> DataFrame:
    """Per group: readings (exact count) and approximate quantiles named by ``probs``.

    Uses one mergeable quantile sketch per group, so memory per group is
    bounded by ``accuracy`` and not by the group's size.
    """
    names = list(probs)
    q = F.percentile_approx(F.col(value), [probs[n] for n in names], accuracy)
    out = featured.groupBy(*by).agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select(*by, "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def exact_quartiles(featured: DataFrame, by: Sequence[str] = ("meter_id",), value: str = TARGET) -> DataFrame:
    """Exact nearest-rank quartiles per group: v_k with k = ceil(p n), k >= 1.

    Rows are first reduced to (group, value, count) by a hash aggregation,
    which is where the volume goes; the running count then walks each group's
    distinct values in order. A group's window holds its distinct values, not
    its rows, and the window buffer spills to disk.
    """
    by = list(by)
    counts = featured.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    ranked = counts.withColumns({"_cum": F.sum("_c").over(running), "_n": F.sum("_c").over(whole)})

    def nearest_rank(p: float):
        k = F.greatest(F.ceil(F.col("_n") * F.lit(p)), F.lit(1))
        return F.min(F.when(F.col("_cum") >= k, F.col(value)))

    return ranked.groupBy(*by).agg(
        F.max("_n").alias("readings"),
        F.min(value).alias("min"),
        nearest_rank(0.25).alias("q25"),
        nearest_rank(0.5).alias("q50"),
        nearest_rank(0.75).alias("q75"),
        F.max(value).alias("max"),
    )


def value_counts(featured: DataFrame, by: Sequence[str] = (), value: str = TARGET) -> DataFrame:
    """(by..., value, _n): rows per distinct value, a hash aggregation combined map-side.

    Readings have a fixed resolution, so this is far smaller than the rows;
    histograms take their bounds and their bins from this one relation
    instead of reading the readings twice.
    """
    return featured.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))


def histogram_bounds(counts: DataFrame, value: str = TARGET) -> Column:
    """The overall (lo, hi) of ``value`` as one scalar subquery (a struct column).

    Spark evaluates it once per query and uses the result as a value, so the
    bounds reach every row without a join. The bounds read the count column on
    purpose: the value-count relation then stays shared with the binning side,
    and Spark reuses its shuffle instead of deriving the readings a second time.
    """
    present = F.when(F.col("_n") > 0, F.col(value))
    return counts.agg(F.struct(F.min(present).alias("lo"), F.max(present).alias("hi"))).scalar()


def with_bin(counts: DataFrame, value: str = TARGET, bins: int = 50) -> DataFrame:
    """Add ``bin`` (1..bins) of equal-width bins between the overall min and max.

    bin = floor((x - lo) / w) + 1 with w = (hi - lo) / bins, the maximum in the
    last bin, and every row in bin 1 when min equals max. Also adds the bounds
    as _lo, _hi and _w.
    """
    bounds = histogram_bounds(counts, value)
    lo, hi = bounds["lo"], bounds["hi"]
    w = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col(value) - lo) / w) + F.lit(1)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    return counts.withColumns({"_lo": lo, "_hi": hi, "_w": w, "bin": b.cast("int")})


def value_histogram(featured: DataFrame, value: str = TARGET, bins: int = 50) -> DataFrame:
    """bin, lower, upper, readings for each non-empty bin; counts sum to the row count."""
    binned = with_bin(value_counts(featured, (), value), value, bins)
    out = binned.groupBy("bin").agg(
        F.sum("_n").alias("readings"), F.first("_lo").alias("_lo"), F.first("_w").alias("_w"))
    return out.select(
        "bin",
        (F.col("_lo") + (F.col("bin") - F.lit(1)).cast("double") * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin").cast("double") * F.col("_w")).alias("upper"),
        "readings",
    ).orderBy("bin")


def season_histograms(featured: DataFrame, value: str = TARGET, bins: int = 50) -> DataFrame:
    """season, bin, readings on the common bins of the whole table."""
    binned = with_bin(value_counts(featured, ["season"], value), value, bins)
    return binned.groupBy("season", "bin").agg(F.sum("_n").alias("readings"))
