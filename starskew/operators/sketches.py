"""Key profiles that can be stored for a part of the rows and merged later.

A sketch row stands for all rows of one group and key column: their number, mean,
squared distances from the mean, smallest and largest hash code, and a KLL sketch of
the codes. Merging gives counts, means, deviations and extremes as if all rows had
been read again, and quartiles within ``RANK_ERROR`` of their place in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starskew.functions.stats import SKEW_THRESHOLD
from starskew.operators.profile import QUARTILE_NAMES, QUARTILES, join_on_keys, key_codes, with_skew

# A sketch of this size holds at most about 200 KB and misses a rank by less than RANK_ERROR.
SKETCH_SIZE = 8192
RANK_ERROR = 0.001


def sketch_keys(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """One sketch row per group and key column of ``df``; NULL keys count as a value."""
    codes = key_codes(df, cols, keep=group_cols).unpivot(list(group_cols), list(cols), "column_name", "value")
    return codes.groupBy(*group_cols, "column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        (F.var_pop("value") * F.count("value")).alias("spread"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.kll_sketch_agg_bigint("value", SKETCH_SIZE).alias("sketch"),
    )


def merged_key_profile(sketches: DataFrame, group_cols: Sequence[str] = (), threshold: float = SKEW_THRESHOLD) -> DataFrame:
    """The key profile of all rows behind ``sketches``, per group and key column."""
    keys = [*group_cols, "column_name"]
    means = sketches.groupBy(*keys).agg((F.sum(F.col("count") * F.col("mean")) / F.sum("count")).alias("all_mean"))
    spread = F.sum(F.col("spread") + F.col("count") * F.pow(F.col("mean") - F.col("all_mean"), F.lit(2)))
    merged = join_on_keys(sketches, means, keys, broadcast=True).groupBy(*keys).agg(
        F.sum("count").alias("count"),
        F.first("all_mean").alias("mean"),
        F.when(F.sum("count") >= 2, F.sqrt(spread / (F.sum("count") - 1))).alias("stddev"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quartiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(q))).alias(name)
        for q, name in zip(QUARTILES, QUARTILE_NAMES, strict=True)
    ]
    return with_skew(merged.select(*keys, "count", "mean", "stddev", "min", *quartiles, "max"), threshold)


def trailing_key_profile(sketches: DataFrame, month: Column, months: int) -> DataFrame:
    """For every month with rows, the key profile of that month and the ``months`` - 1 before it.

    ``month`` is the first day of the month that a sketch row stands for. A month's
    rows are read once, for its sketch, however many profiles it takes part in. Rows
    without a month take part in none.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    dated = sketches.withColumn("from_month", month)
    reported = dated.select(F.col("from_month").alias("month")).distinct()
    reached = F.explode(F.sequence("from_month", F.add_months("from_month", months - 1), F.expr("interval 1 month")))
    spread_out = dated.select(reached.alias("month"), "column_name", "count", "mean", "spread", "min", "max", "sketch")
    return merged_key_profile(spread_out.join(reported, "month", "left_semi"), ["month"])
