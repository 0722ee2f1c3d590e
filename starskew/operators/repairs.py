"""Finding what a text column could join to, and repairing keys that nearly match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy, keyed_join, small_sides, with_row_place
from starskew.sinks.storage import materialize


def text_value_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per value of each text column: column_name, value, rows. NULLs are left out.

    One scan and one map-side-combined aggregate, whatever the number of columns.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    values = df.select(*cols).unpivot([], list(cols), "column_name", "value").where("value IS NOT NULL")
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def join_candidates(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Every pair of a fact and a dimension text column that share a value.

    Columns: fact_column, dim_table, dim_column, fact_values (distinct values of
    the fact column), shared_values, matched_rows (fact rows holding a shared
    value), match_rate (their share of the non-NULL fact rows) and is_unique (no
    two dimension rows hold the same value). Only distinct values with their row
    counts are joined, so a frequent value weighs no more than a rare one.
    """
    counts = materialize(text_value_counts(fact).toDF("fact_column", "value", "rows"))
    totals = counts.groupBy("fact_column").agg(
        F.count(F.lit(1)).alias("fact_values"), F.sum("rows").alias("filled_rows")
    )
    sides = [text_value_counts(d).select(F.lit(n).alias("dim_table"), "*") for n, d in dims.items()]
    held = materialize(reduce(DataFrame.unionByName, sides).toDF("dim_table", "dim_column", "value", "dim_rows"))
    unique = held.groupBy("dim_table", "dim_column").agg((F.max("dim_rows") == 1).alias("is_unique"))
    shared = (
        counts.join(held, "value")
        .groupBy("fact_column", "dim_table", "dim_column")
        .agg(F.count(F.lit(1)).alias("shared_values"), F.sum("rows").alias("matched_rows"))
    )
    return (
        shared.join(totals, "fact_column")
        .join(unique, ["dim_table", "dim_column"])
        .select(
            "fact_column", "dim_table", "dim_column", "fact_values", "shared_values", "matched_rows",
            (F.col("matched_rows") / F.col("filled_rows")).alias("match_rate"), "is_unique",
        )
    )


def _plain(text: str) -> Column:
    return F.lower(F.trim(text))


def unknown_keys(fact: DataFrame, codes: Mapping[str, DataFrame]) -> DataFrame:
    """Each fact key value that its dimension does not hold: column_name, value, rows, code.

    ``codes`` maps a fact column to a one-column frame of the codes that exist.
    ``code`` is the only one equal to the value without outer spaces and
    regardless of case; it is NULL if there is none or more than one.
    """
    known = reduce(
        DataFrame.unionByName, [d.toDF("code").select(F.lit(c).alias("column_name"), "code") for c, d in codes.items()]
    )
    known = known.where("code IS NOT NULL").distinct()
    single = (
        known.groupBy("column_name", _plain("code").alias("plain"))
        .agg(F.count(F.lit(1)).alias("spellings"), F.min("code").alias("code"))
        .where("spellings = 1")
        .drop("spellings")
    )
    # Written first, or Spark would drop known values before counting, and shuffle every fact row for it.
    unknown = materialize(text_value_counts(fact, list(codes))).join(
        known.withColumnRenamed("code", "value"), ["column_name", "value"], "left_anti"
    )
    return (
        unknown.withColumn("plain", _plain("value"))
        .join(single, ["column_name", "plain"], "left")
        .select("column_name", "value", "rows", "code")
    )


def repair_keys(
    fact: DataFrame, unknown: DataFrame, cols: Sequence[str], policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """The fact with repairable keys replaced, and how many were repaired and are still unknown.

    ``unknown`` comes from ``unknown_keys``, written once. Known keys and NULLs
    stay as they are, so repairing the result again changes nothing. Adds the
    columns repaired_keys and unknown_keys.
    """
    sides = [
        unknown.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_value{i}"), F.col("code").alias(f"_code{i}"), F.lit(True).alias(f"_unknown{i}")
        )
        for i, c in enumerate(cols)
    ]
    fits = small_sides(sides, policy)
    rows = fact if all(fits) else with_row_place(fact)
    for i, (side, small) in enumerate(zip(sides, fits, strict=True)):
        rows = keyed_join(rows, side, [cols[i]], [f"_value{i}"], "left", policy, right_small=small)
    repaired = [F.col(f"_code{i}").isNotNull().cast("int") for i in range(len(cols))]
    unmatched = [(F.col(f"_unknown{i}").isNotNull() & F.col(f"_code{i}").isNull()).cast("int") for i in range(len(cols))]
    keys = {c: F.coalesce(F.col(f"_code{i}"), F.col(c)).alias(c) for i, c in enumerate(cols)}
    return rows.select(
        *[keys.get(c, F.col(c)) for c in fact.columns],
        reduce(Column.__add__, repaired).alias("repaired_keys"),
        reduce(Column.__add__, unmatched).alias("unknown_keys"),
    )
