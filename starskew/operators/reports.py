"""Frequency and data-quality reports over key columns.

All of them aggregate with map-side combining first, so a value held by a third
of the rows is one row per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starskew.functions.keys import MISSING, fill_missing, hash_code
from starskew.operators.profile import flags_from_code_counts, profile_keys, top_share, value_counts
from starskew.sinks.storage import materialize

# Spread of the first round of a top-k: candidates are ranked within this many
# hash buckets of values, so no single task orders all values of a column.
_TOPK_SPREAD = 64


def _with_share(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*keys).agg(F.sum("row_count").alias("__n"))
    return counts.join(F.broadcast(totals), list(keys)).withColumn(
        "share", F.col("row_count") / F.col("__n")
    ).drop("__n")


def key_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct value of each key column (NULL a value), with its share.

    Columns: column_name, key_value, row_count, share. Per column the counts sum
    to the row count.
    """
    counts = value_counts(df, cols, value_type="string").select(
        "column_name", F.col("value").alias("key_value"), F.col("cnt").alias("row_count")
    )
    return _with_share(counts, ["column_name"])


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence, k: int, spread_col: str
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, ranked 1..k.

    Ranks first within hash buckets of ``spread_col`` and then among the at most
    ``k * _TOPK_SPREAD`` survivors of each group, so a group with millions of
    rows is never ordered in one task. Ties must be broken by ``order``.
    """
    bucket = F.pmod(F.hash(F.col(spread_col)), F.lit(_TOPK_SPREAD))
    first = df.withColumn("__bucket", bucket).withColumn(
        "__r", F.row_number().over(Window.partitionBy(*group_cols, "__bucket").orderBy(*order))
    )
    survivors = first.where(F.col("__r") <= k).drop("__r", "__bucket")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def hot_key_values(df: DataFrame, cols: Sequence[str], k: int = 3) -> DataFrame:
    """The ``k`` most frequent values per key column.

    Ties go to the smaller value in byte order, NULL first. Columns:
    column_name, rank, key_value, row_count, share.
    """
    counts = key_value_counts(df, cols)
    order = [F.desc("row_count"), F.asc_nulls_first("key_value")]
    top = top_k_per_group(counts, ["column_name"], order, k, "key_value")
    return top.select("column_name", F.col("rank").cast("int").alias("rank"), "key_value", "row_count", "share")


def skew_flag_vs_frequency(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The hash-quartile skew flag beside each key's real top-value share.

    For text keys one scan serves both: the value counts give the shares, and
    since a code is a function of its value, summing them by code gives the
    code counts behind the flag.
    """
    if all(isinstance(df.schema[c].dataType, T.StringType) for c in cols):
        values = materialize(value_counts(df, cols))
        shares = values.groupBy("column_name").agg((F.max("cnt") / F.sum("cnt")).alias("top_share"))
        codes = values.groupBy("column_name", hash_code("value").alias("value")).agg(
            F.sum("cnt").cast("long").alias("cnt")
        )
        flags = flags_from_code_counts(codes, cols)
    else:
        shares = top_share(df, cols)
        flags = profile_keys(df, cols)
    flags = flags.select("column_name", "iqr_skewness", "is_skewed")
    return shares.join(F.broadcast(flags), ["column_name"], "right").select(
        "column_name", "top_share", "iqr_skewness", "is_skewed"
    )


def sentinel_value_conflicts(df: DataFrame, cols: Sequence[str], sentinel: str = MISSING) -> DataFrame:
    """Per key: NULL rows, rows holding the literal sentinel, and whether both occur.

    In sentinel mode both kinds meet the same dimension rows, so a conflict
    means the sentinel stand-in changes results.
    """
    aggs = []
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.coalesce(F.col(c).cast("string") == F.lit(sentinel), F.lit(False))).alias(f"{c}__text"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").cast("long").alias("null_rows"),
                    F.col(f"{c}__text").cast("long").alias("missing_text_rows"),
                )
                for c in cols
            ]
        )
    )
    out = wide.select(rows.alias("r")).select("r.*")
    return out.withColumn("conflict", (F.col("null_rows") > 0) & (F.col("missing_text_rows") > 0))


def composite_key_collisions(
    df: DataFrame, cols: Sequence[str], sep: str = "_", sentinel: str = MISSING
) -> DataFrame:
    """Distinct key tuples whose joined text equals another tuple's.

    Tuples are NULL-filled first, as sentinel mode does. Columns: concated,
    then the filled key columns.
    """
    filled = df.select(*[fill_missing(c, sentinel).alias(c) for c in cols]).distinct()
    keyed = filled.withColumn("concated", F.concat_ws(sep, *[F.col(c) for c in cols]))
    shared = keyed.groupBy("concated").agg(F.count(F.lit(1)).alias("__tuples")).where(F.col("__tuples") > 1)
    return keyed.join(shared.select("concated"), ["concated"], "left_semi").select("concated", *cols)


def partition_row_counts(df: DataFrame, part_cols: Sequence[str]) -> DataFrame:
    """Stored rows per partition (NULL values form their own partition)."""
    return df.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("row_count"))


def multiset_difference(
    left: DataFrame, right: DataFrame, cols: Sequence[str], left_name: str, right_name: str
) -> DataFrame:
    """Tuples of ``cols`` whose number of occurrences differs between two frames.

    One aggregation over the union (NULL equal to NULL in grouping); no join.
    Columns: ``cols``, then the two counts. Empty when the multisets are equal.
    """
    a = left.select(*cols, F.lit(1).cast("long").alias("__l"), F.lit(0).cast("long").alias("__r"))
    b = right.select(*cols, F.lit(0).cast("long").alias("__l"), F.lit(1).cast("long").alias("__r"))
    counted = a.unionByName(b).groupBy(*cols).agg(F.sum("__l").alias(left_name), F.sum("__r").alias(right_name))
    return counted.where(F.col(left_name) != F.col(right_name))


def profile_every_partition(df: DataFrame, cols: Sequence[str], part_cols: Sequence[str]) -> DataFrame:
    """Exact key profile and skew flag of each partition, one row per partition and column."""
    prof = profile_keys(df, cols, group_cols=part_cols)
    return prof.select(*part_cols, "column_name", "count", "p25", "p50", "p75", "max", "iqr_skewness", "is_skewed")
