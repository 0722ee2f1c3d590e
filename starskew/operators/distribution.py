"""Chart data computed over all rows: quartile-bin counts and kernel densities."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.operators.profile import _moments, exact_quantiles, key_codes, value_counts
from starskew.sinks.storage import materialize

# Beyond this many bandwidths exp(-z*z/2) is exactly 0.0 in doubles, so skipping
# those grid points changes no sum.
_KERNEL_REACH = 40.0
# Values are summed up in cells of a sixteenth of a bandwidth. With so many terms the
# series is right to about 2e-12 of each kernel, as far out as the kernel reaches.
_CELLS_PER_BANDWIDTH = 16
_SERIES_TERMS = 16


def _quartile_edges(counts: DataFrame) -> DataFrame:
    stats = _moments(counts, ["column_name"]).select("column_name", "count", "min", "max")
    quarts = exact_quantiles(counts, ["column_name"])
    return stats.join(F.broadcast(quarts), ["column_name"])


def quartile_bins(counts: DataFrame, value_type: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Four bins per column between min, exact quartiles and max, with row counts.

    Bin i spans ``[e(i-1), e(i))`` and bin 4 also holds the max, so every row
    falls in exactly one bin. Every column gets four rows, zero counts included;
    with ``cols`` given, a column without values gets four empty bins with NULL
    edges.
    """
    edges = _quartile_edges(counts)
    if cols is not None:
        names = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
        edges = names.join(F.broadcast(edges), ["column_name"], "left").withColumn(
            "count", F.coalesce(F.col("count"), F.lit(0).cast("long"))
        )
    e = [F.col("min"), F.col("p25"), F.col("p50"), F.col("p75"), F.col("max")]
    bins = F.explode(
        F.array(*[F.struct(F.lit(i + 1).alias("bin"), e[i].alias("lower"), e[i + 1].alias("upper")) for i in range(4)])
    )
    skeleton = edges.select("column_name", "count", bins.alias("b")).select(
        "column_name", "count", "b.bin", "b.lower", "b.upper"
    )
    v = F.col("value")
    which = (
        F.when(v < F.col("p25"), 1).when(v < F.col("p50"), 2).when(v < F.col("p75"), 3).otherwise(4)
    )
    tallied = (
        counts.join(F.broadcast(edges.select("column_name", "p25", "p50", "p75")), ["column_name"])
        .groupBy("column_name", which.alias("bin"))
        .agg(F.sum("cnt").alias("row_count"))
    )
    out = skeleton.join(F.broadcast(tallied), ["column_name", "bin"], "left")
    return out.select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        F.col("lower").cast(value_type).alias("lower"),
        F.col("upper").cast(value_type).alias("upper"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        "count",
    )


def quantile_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartile-bin counts of numeric measures (as doubles, NULLs left out).

    Adds ``density = row_count / (n * (upper - lower))``, NULL for a bin of zero
    width.
    """
    counts = materialize(value_counts(df, cols, value_type="double", drop_nulls=True))
    out = quartile_bins(counts, "double", cols)
    width = F.col("upper") - F.col("lower")
    density = F.when(width != 0, F.col("row_count") / (F.col("count") * width))
    # A column without values has NULL edges, hence NULL width and density.
    return out.select("column_name", "bin", "lower", "upper", "row_count", density.alias("density"))


def key_hash_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartile-bin counts of key hash codes; the four counts sum to the row count."""
    counts = materialize(value_counts(key_codes(df, cols), cols, value_type="long"))
    return quartile_bins(counts, "long", cols).drop("count")


def _cell_moments(placed: DataFrame) -> DataFrame:
    """Per column and cell, what its values add to a sum of Gaussian kernels.

    With ``t`` and ``z`` the distances of a value and of a grid point from the
    cell's centre, in bandwidths, ``exp(-(z-t)**2/2)`` is ``exp(-z**2/2)`` times
    the sum over k of ``z**k / k! * t**k * exp(-t**2/2)``. The factors without
    ``z`` are summed here, as ``m0``, ``m1`` and so on.
    """
    params = ["column_name", "lo", "step", "h", "count"]
    cell = F.floor((F.col("value") - F.col("lo")) / F.col("h") * _CELLS_PER_BANDWIDTH)
    center = F.col("lo") + (cell + 0.5) / _CELLS_PER_BANDWIDTH * F.col("h")
    t = (F.col("value") - F.col("center")) / F.col("h")
    near = placed.withColumn("center", center).withColumn("t", t)
    weight = F.col("cnt") * F.exp(-F.col("t") * F.col("t") / 2)
    moments = [F.sum(weight * F.pow("t", F.lit(k))).alias(f"m{k}") for k in range(_SERIES_TERMS)]
    return near.groupBy(*params, "center").agg(*moments)


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``column`` on ``points`` evenly spaced grid points.

    Bandwidth is Scott's rule ``h = s * n**(-1/5)`` with the sample deviation
    ``s``; ``x_j = min + j * (max - min) / (points - 1)``. Values are first summed
    up per small cell (``_cell_moments``), so the work on grid points grows with
    the range of the values in bandwidths, not with how many distinct values
    there are. Density is NULL when ``h`` is 0 or undefined; no rows when there
    are no values.
    """
    if points < 2:
        raise ValueError("points must be at least 2")
    counts = materialize(value_counts(df, [column], value_type="double", drop_nulls=True))
    stats = _moments(counts, ["column_name"])
    h = F.col("stddev") * F.pow(F.col("count").cast("double"), F.lit(-0.2))
    step = (F.col("max") - F.col("min")) / F.lit(points - 1)
    params = stats.select(
        "column_name", "count", F.col("min").alias("lo"), step.alias("step"), h.alias("h")
    )
    grid = params.select(
        "column_name", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "lo", "step", "h"
    ).select("column_name", "point", (F.col("lo") + F.col("point") * F.col("step")).alias("x"), "h")
    usable = F.col("h").isNotNull() & (F.col("h") > 0) & ~F.isnan(F.col("h"))
    cells = _cell_moments(counts.join(F.broadcast(params.where(usable & (F.col("step") > 0))), ["column_name"]))
    reach = F.lit(_KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("center") - reach - F.col("lo")) / F.col("step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((F.col("center") + reach - F.col("lo")) / F.col("step")).cast("int"))
    x = F.col("lo") + F.col("point") * F.col("step")
    contrib = (
        cells.where(first <= last)
        .select("*", F.explode(F.sequence(first, last)).alias("point"))
        .withColumn("z", (x - F.col("center")) / F.col("h"))
    )
    z, series = F.col("z"), F.lit(0.0)
    for k in reversed(range(_SERIES_TERMS)):
        series = F.col(f"m{k}") + series * z / (k + 1)
    norm = F.col("count") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    summed = contrib.groupBy("column_name", "point").agg(F.sum(F.exp(-z * z / 2) * series / norm).alias("density"))
    # A single distinct value with positive h cannot occur (h > 0 needs two
    # different values), so step > 0 whenever h is usable.
    out = grid.join(summed, ["column_name", "point"], "left")
    density = F.when(usable, F.coalesce(F.col("density"), F.lit(0.0)))
    return out.select("column_name", F.col("point").cast("int").alias("point"), "x", density.alias("density"))
