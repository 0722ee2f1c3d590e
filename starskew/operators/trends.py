"""How key values shift over time, and which values occur together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy, keyed_join
from starskew.operators.profile import value_counts
from starskew.sinks.storage import materialize

# Products of two row counts need more than 64 bits.
_WHOLE = "decimal(38,0)"


def key_share_drift(rows: DataFrame, cols: Sequence[str], period: Column) -> DataFrame:
    """How much the shares of each column's values changed from one period to the next.

    One row per period with rows and column: row_count, distinct_values, new_values
    (in no earlier period), drift (half the summed change in share since the
    previous period that has rows), and the value whose share rose most with its
    rise. Of equal rises NULL wins, then the first in byte order. NULL counts as a
    value. The first period has no drift. Shares are compared as whole numbers, so
    equal rises are exactly equal.

    The rows are counted once; everything else works on one count for each value and period.
    """
    dated = rows.select(period.alias("period"), *cols)
    counts = materialize(value_counts(dated, cols, ["period"], "string"))
    # One short row for each period, ordered in one task.
    sizes = counts.where(F.col("column_name") == cols[0]).groupBy("period").agg(F.sum("cnt").alias("row_count"))
    order = Window.orderBy("period")
    periods = materialize(
        sizes.select("period", "row_count", F.lag("row_count").over(order).alias("before"), F.lead("period").over(order).alias("next"))
    )
    now = counts.select("period", "column_name", "value", F.col("cnt").alias("now"), F.lit(0).cast("long").alias("was"))
    following = F.broadcast(periods.where("next is not null").select("period", "next"))
    was = counts.join(following, "period").select("next", "column_name", "value", F.lit(0).cast("long"), "cnt")
    both = now.union(was).groupBy("period", "column_name", "value").agg(F.sum("now").alias("now"), F.sum("was").alias("was"))

    sized = both.join(F.broadcast(periods.drop("next")), "period")
    change = F.col("now").cast("decimal(19,0)") * F.col("before").cast("decimal(18,0)") - F.col("was").cast("decimal(19,0)") * F.col(
        "row_count"
    ).cast("decimal(18,0)")
    sized = sized.withColumn("change", change.cast(_WHOLE))
    found = sized.groupBy("period", "column_name", "row_count", "before").agg(
        F.count_if(F.col("now") > 0).alias("distinct_values"),
        F.sum(F.abs("change").cast("double")).alias("moved"),
        F.min(F.struct((-F.col("change")).alias("fall"), F.col("value").isNotNull().alias("held"), "value")).alias("top"),
    )
    first = counts.groupBy("column_name", "value").agg(F.min("period").alias("period"))
    new = first.groupBy("period", "column_name").agg(F.count("*").alias("new_values"))
    share = F.col("row_count").cast("double") * F.col("before")
    return found.join(new, ["period", "column_name"], "left").select(
        "period",
        "column_name",
        "row_count",
        "distinct_values",
        F.coalesce("new_values", F.lit(0)).alias("new_values"),
        (F.col("moved") / 2 / share).alias("drift"),
        F.when(F.col("before").isNotNull(), F.col("top.value")).alias("rising_value"),
        (-F.col("top.fall").cast("double") / share).alias("rise"),
    )


def found_together(rows: DataFrame, group: str, item: str, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """How often two items share a group, against what chance would give.

    Returns item_a and item_b (in byte order), groups_a, groups_b, groups_both and
    lift = groups_both * all groups / (groups_a * groups_b), for every pair that shares
    a group. Repeated rows and rows without an item change nothing.

    Each group's items meet once; pairs are counted before they are shuffled. A
    group of n items has n * (n - 1) / 2 pairs, so groups must be of the size of a
    receipt, not of a store.
    """
    held = F.array_sort(F.collect_set(item)).alias("items")
    groups = materialize(rows.where(F.col(item).isNotNull()).groupBy(group).agg(held).select("items"))
    total = groups.count()
    counts = groups.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("groups"))

    later = lambda place: F.slice("items", place + 2, F.size("items"))
    pairs = F.flatten(
        F.transform("items", lambda a, place: F.transform(later(place), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    )
    both = groups.where(F.size("items") > 1).select(F.explode(pairs).alias("pair"))
    both = materialize(both.groupBy("pair.item_a", "pair.item_b").agg(F.count("*").alias("groups_both")))
    for side in ("a", "b"):
        own = counts.toDF(f"_{side}", f"groups_{side}")
        both = keyed_join(both, own, [f"item_{side}"], [f"_{side}"], "inner", policy).drop(f"_{side}")
    lift = F.col("groups_both") * F.lit(float(total)) / (F.col("groups_a").cast("double") * F.col("groups_b"))
    return both.select("item_a", "item_b", "groups_a", "groups_b", "groups_both", lift.alias("lift"))
