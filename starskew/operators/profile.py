"""Distribution profiles of key hash codes and numeric measures.

Everything starts from **value counts**: one row per (group, column, distinct
value) with its row count, built from an ``unpivot`` and a hash aggregate that
combines map-side. A value held by a third of all rows becomes a single row per
task before any shuffle, so heavy keys cost nothing extra.

Quantiles are exact and need no global sort. Values are cut into ordered
buckets (``order_bucket``); bucket totals give running counts per column, which
locate the one bucket holding each quantile; only those buckets are then ordered
row by row, after cutting those with very many values again. The small per-column tables joined back are bounded by the number
of groups and columns, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starskew.functions.keys import hash_code
from starskew.functions.stats import SKEW_THRESHOLD, order_bucket, quartile_skewness, skew_flag
from starskew.sinks.storage import materialize

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
QUARTILE_NAMES = ("p25", "p50", "p75")

# Relative rank error of the approximate method (percentile_approx accuracy).
APPROX_ACCURACY = 10_000

# Distinct values that one task may put in order, and the parts that a larger piece is cut into.
PIECE_VALUES = 1_000_000
PIECE_PARTS = 4096


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", broadcast: bool = False
) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key.

    Group keys such as a NULL partition value must meet their own statistics.
    ``broadcast`` marks ``right`` as small; callers pass it only for tables with
    one row per group and column (or a few per quantile), a structural bound.
    """
    renamed = right.select(
        *[F.col(k).alias(f"__rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"__rk_{k}"])
        cond = part if cond is None else cond & part
    if broadcast:
        renamed = F.broadcast(renamed)
    return left.join(renamed, cond, how).drop(*[f"__rk_{k}" for k in keys])


def key_codes(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Each key column replaced by its hash code (``hash_code``), same names."""
    return df.select(*keep, *[hash_code(c).alias(c) for c in cols])


def value_counts(
    df: DataFrame,
    cols: Sequence[str],
    group_cols: Sequence[str] = (),
    value_type: str | None = None,
    drop_nulls: bool = False,
) -> DataFrame:
    """Long table ``(group..., column_name, value, cnt)`` of distinct values.

    ``value_type`` casts every column to one type first (``unpivot`` needs a
    common type). NULL is kept as a value unless ``drop_nulls``.
    """
    wide = df.select(*group_cols, *[(F.col(c).cast(value_type) if value_type else F.col(c)).alias(c) for c in cols])
    long = wide.unpivot(list(group_cols), list(cols), "column_name", "value")
    if drop_nulls:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy(*group_cols, "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """count, mean, sample stddev, min and max per ``keys`` from value counts.

    The deviation uses the two-pass formula (sum of squared distances from the
    mean), which does not cancel the way ``sum(x^2) - n*mean^2`` does.
    """
    v = F.col("value").cast("double")
    first = counts.groupBy(*keys).agg(
        F.sum("cnt").cast("long").alias("count"),
        (F.sum(F.col("cnt") * v) / F.sum("cnt")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    spread = (
        join_on_keys(counts, first.select(*keys, F.col("mean").alias("__mean")), keys, broadcast=True)
        .groupBy(*keys)
        .agg(F.sum(F.col("cnt") * F.pow(v - F.col("__mean"), 2)).alias("__ss"))
    )
    out = join_on_keys(first, spread, keys, "left", broadcast=True)
    stddev = F.when(F.col("count") >= 2, F.sqrt(F.col("__ss") / (F.col("count") - 1)))
    return out.withColumn("stddev", stddev).drop("__ss")


def narrowed(fine: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cut each quantile's piece of values until it has at most ``PIECE_VALUES`` of them.

    ``fine`` holds, per quantile, the values of the bucket that contains it, and in
    ``__offset`` how many rows lie below. Each round cuts the range of a piece into
    equal parts and keeps the part that holds the quantile. A piece's smallest and
    largest value never fall into one part, so every round makes it smaller.
    """
    piece, v = [*keys, "__qi"], F.col("value").cast("double")
    while True:
        fine = materialize(fine)
        ranges = fine.groupBy(*piece).agg(F.count("*").alias("__values"), F.min(v).alias("__low"), F.max(v).alias("__high"))
        if ranges.where((F.col("__values") > PIECE_VALUES) & (F.col("__high") > F.col("__low"))).isEmpty():
            return fine
        share = F.try_divide(v - F.col("__low"), F.col("__high") - F.col("__low"))
        part = F.coalesce(F.least(F.floor(share * PIECE_PARTS), F.lit(PIECE_PARTS - 1)), F.lit(0)).cast("int")
        placed = join_on_keys(fine, ranges.drop("__values"), piece).withColumn("__part", part).drop("__low", "__high")
        totals = placed.groupBy(*piece, "__offset", "__num", "__den", "__n", "__part").agg(F.sum("cnt").alias("__rows"))
        order = Window.partitionBy(*piece).orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        upto = totals.withColumn("__upto", F.col("__offset") + F.sum("__rows").over(order))
        below = F.col("__upto") - F.col("__rows")
        target = F.col("__num") * F.col("__n")
        held = upto.where((F.col("__upto") * F.col("__den") >= target) & (below * F.col("__den") < target))
        fine = join_on_keys(placed.drop("__offset"), held.select(*piece, "__part", below.alias("__offset")), [*piece, "__part"]).drop("__part")


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[Fraction] = QUARTILES,
    names: Sequence[str] = QUARTILE_NAMES,
) -> DataFrame:
    """Exact quantiles per ``keys`` from value counts.

    The q-quantile is the smallest value with at least ``q * n`` rows at or below
    it. Comparisons use integers (``den * running >= num * n``), never floats.
    Returns ``keys`` plus one column per name; groups with no rows are absent.
    """
    keys = list(keys)
    fracs = [Fraction(q) for q in quantiles]
    b = counts.withColumn("__bucket", order_bucket(F.col("value")))
    totals = b.groupBy(*keys, "__bucket").agg(F.sum("cnt").alias("__brows"))
    upto = F.sum("__brows").over(
        Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = totals.withColumn("__upto", upto).withColumn("__n", F.sum("__brows").over(Window.partitionBy(*keys)))
    qs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(f.numerator).alias("num"), F.lit(f.denominator).alias("den")) for i, f in enumerate(fracs)])
    )
    targets = (
        totals.select("*", qs.alias("__q"))
        .where(
            (F.col("__upto") * F.col("__q.den") >= F.col("__q.num") * F.col("__n"))
            & ((F.col("__upto") - F.col("__brows")) * F.col("__q.den") < F.col("__q.num") * F.col("__n"))
        )
        .select(
            *keys,
            "__bucket",
            F.col("__q.qi").alias("__qi"),
            F.col("__q.num").alias("__num"),
            F.col("__q.den").alias("__den"),
            (F.col("__upto") - F.col("__brows")).alias("__offset"),
            "__n",
        )
    )
    fine = join_on_keys(b, targets, [*keys, "__bucket"], broadcast=True)
    if counts.count() > PIECE_VALUES:
        fine = narrowed(fine, keys)
    running = F.col("__offset") + F.sum("cnt").over(
        Window.partitionBy(*keys, "__qi").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    hits = fine.withColumn("__cum", running).where(F.col("__cum") * F.col("__den") >= F.col("__num") * F.col("__n"))
    picked = hits.groupBy(*keys, "__qi").agg(F.min("value").alias("__v"))
    wide = picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__qi") == i, F.col("__v"))).alias(name) for i, name in enumerate(names)]
    )
    return wide


def _approx_quartiles(values: DataFrame, cols: Sequence[str], keys_group: Sequence[str]) -> DataFrame:
    """Quartiles by ``percentile_approx`` (rank error at most n / 10000)."""
    long = values.unpivot(list(keys_group), list(cols), "column_name", "value").where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [float(x) for x in QUARTILES], APPROX_ACCURACY)
    agg = long.groupBy(*keys_group, "column_name").agg(q.alias("__q"))
    return agg.select(*keys_group, "column_name", *[F.col("__q")[i].alias(n) for i, n in enumerate(QUARTILE_NAMES)])


def _column_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per requested column name, so empty inputs still report them."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))


def summarize(
    df: DataFrame,
    cols: Sequence[str],
    group_cols: Sequence[str] = (),
    value_type: str = "long",
    drop_nulls: bool = False,
    method: str = "exact",
) -> DataFrame:
    """count, mean, stddev, min, p25, p50, p75, max of ``cols`` per group.

    ``method="exact"`` (default) computes exact quartiles from value counts,
    which spreads over the cluster; ``"approx"`` uses ``percentile_approx``
    whose sketches all merge in one task. Without groups every column of
    ``cols`` gets a row, with count 0 and NULL statistics when there are no rows.
    """
    if method not in ("exact", "approx"):
        raise ValueError("method must be 'exact' or 'approx'")
    keys = [*group_cols, "column_name"]
    counts = value_counts(df, cols, group_cols, value_type, drop_nulls)
    if method == "exact":
        # Several aggregates read the counts; writing them once keeps the fact
        # to a single scan and cuts the lineage.
        counts = materialize(counts)
    stats = _moments(counts, keys)
    if method == "exact":
        quarts = exact_quantiles(counts, keys)
    else:
        typed = df.select(*group_cols, *[F.col(c).cast(value_type).alias(c) for c in cols])
        quarts = _approx_quartiles(typed, cols, group_cols)
    out = join_on_keys(stats, quarts, keys, "left", broadcast=True)
    if not group_cols:
        out = _column_frame(df, cols).join(F.broadcast(out), ["column_name"], "left").withColumn(
            "count", F.coalesce(F.col("count"), F.lit(0).cast("long"))
        )
    return out.select(
        *group_cols,
        "column_name",
        "count",
        "mean",
        "stddev",
        F.col("min").cast(value_type).alias("min"),
        F.col("p25").cast(value_type).alias("p25"),
        F.col("p50").cast(value_type).alias("p50"),
        F.col("p75").cast(value_type).alias("p75"),
        F.col("max").cast(value_type).alias("max"),
    )


def summarize_columns(df: DataFrame, cols: Sequence[str], method: str = "exact") -> DataFrame:
    """Profile of the hash codes of key columns, one row per column."""
    return summarize(key_codes(df, cols), cols, method=method)


def summarize_numeric_columns(df: DataFrame, cols: Sequence[str], method: str = "exact") -> DataFrame:
    """Profile of numeric measures as doubles, NULLs ignored."""
    return summarize(df, cols, value_type="double", drop_nulls=True, method=method)


def with_skew(summary: DataFrame, threshold: float = SKEW_THRESHOLD) -> DataFrame:
    """Add ``iqr_skewness`` and ``is_skewed`` to a summary with p25/p50/p75/max."""
    p25, p50, p75, mx = F.col("p25"), F.col("p50"), F.col("p75"), F.col("max")
    skew = quartile_skewness(p25, p50, p75)
    return summary.withColumn("iqr_skewness", skew).withColumn(
        "is_skewed", skew_flag(F.col("iqr_skewness"), p25, p50, p75, mx, threshold)
    )


def profile_keys(
    df: DataFrame,
    cols: Sequence[str],
    threshold: float = SKEW_THRESHOLD,
    method: str = "exact",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """The key profile: summary of hash codes plus quartile skewness and flag.

    One scan of ``df`` and one aggregation of distinct codes, written once and
    read by the statistics; only the final rows (one per column and group) are
    small enough to collect.
    """
    summary = summarize(key_codes(df, cols, keep=group_cols), cols, group_cols=group_cols, method=method)
    return with_skew(summary, threshold)


def skew_flags(
    df: DataFrame, cols: Sequence[str], threshold: float = SKEW_THRESHOLD, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Only what the skew flag needs: count, exact quartiles, max, skewness, flag.

    Skips the mean and deviation (a second pass over the counts), for routing
    decisions that read nothing else. Same rows and values as ``profile_keys``
    for the columns it returns.
    """
    codes = key_codes(df, cols, keep=group_cols)
    counts = materialize(value_counts(codes, cols, group_cols, "long"))
    return flags_from_code_counts(counts, cols, threshold, group_cols)


def flags_from_code_counts(
    counts: DataFrame, cols: Sequence[str], threshold: float = SKEW_THRESHOLD, group_cols: Sequence[str] = ()
) -> DataFrame:
    """``skew_flags`` from ``(group..., column_name, value, cnt)`` hash-code counts."""
    keys = [*group_cols, "column_name"]
    stats = counts.groupBy(*keys).agg(F.sum("cnt").cast("long").alias("count"), F.max("value").alias("max"))
    out = join_on_keys(stats, exact_quantiles(counts, keys), keys, "left", broadcast=True)
    if not group_cols:
        out = _column_frame(counts, cols).join(F.broadcast(out), ["column_name"], "left").withColumn(
            "count", F.coalesce(F.col("count"), F.lit(0).cast("long"))
        )
    out = out.select(*keys, "count", F.col("p25").cast("long"), F.col("p50").cast("long"), F.col("p75").cast("long"), F.col("max").cast("long"))
    return with_skew(out, threshold)


def profile_counts(counts: DataFrame, cols: Sequence[str], threshold: float = SKEW_THRESHOLD) -> DataFrame:
    """The key profile from precomputed ``(column_name, value, cnt)`` code counts.

    Used by the streaming profile, whose counts arrive batch by batch.
    """
    keys = ["column_name"]
    merged = materialize(counts.groupBy("column_name", "value").agg(F.sum("cnt").cast("long").alias("cnt")))
    stats = _moments(merged, keys).join(F.broadcast(exact_quantiles(merged, keys)), keys, "left")
    spark_cols = merged.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    out = spark_cols.join(F.broadcast(stats), keys, "left").withColumn("count", F.coalesce(F.col("count"), F.lit(0).cast("long")))
    out = out.select(
        "column_name", "count", "mean", "stddev",
        *[F.col(c).cast("long").alias(c) for c in ("min", "p25", "p50", "p75", "max")],
    )
    return with_skew(out, threshold)


def skewed_keys(profile: DataFrame) -> DataFrame:
    """Names of the flagged columns of a profile."""
    return profile.where(F.col("is_skewed")).select("column_name")


def flagged_names(profile: DataFrame) -> list[str]:
    """Flagged column names on the driver: at most one short row per column."""
    return [r["column_name"] for r in skewed_keys(profile).collect()]


def top_share(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Largest share of rows holding one value (NULL a value), per column."""
    counts = value_counts(df, cols, value_type="string")
    return counts.groupBy("column_name").agg(
        (F.max("cnt") / F.sum("cnt")).alias("top_share")
    )

