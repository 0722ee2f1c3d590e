"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.operators.joins import JoinPolicy, keyed_join
from starskew.sinks.storage import materialize

# Links of one vertex that meet in one task; more are dealt to several.
HOT_LINKS = 1_000_000
JOINS = JoinPolicy(broadcast_max_rows=100_000)


def _star(edges: DataFrame, to_larger: bool, split: bool) -> DataFrame:
    """Move each vertex's links from itself to the smallest vertex near it."""
    ends = edges.select(F.col("a").alias("v"), F.col("b").alias("near"))
    if to_larger:
        ends = ends.unionByName(edges.select(F.col("b").alias("v"), F.col("a").alias("near")))
    smallest = ends.groupBy("v").agg(F.least(F.min("near"), F.first("v")).alias("root"), F.ceil(F.count("*") / HOT_LINKS).alias("parts"))
    if split:
        # At most one vertex for every HOT_LINKS links is hot, so these few go to all tasks.
        hot = smallest.where("parts > 1").select("v", "parts")
        part = F.pmod(F.xxhash64("near"), F.coalesce("parts", F.lit(1)))
        dealt = ends.join(F.broadcast(hot), "v", "left").select("v", "near", part.alias("part"))
        copies = smallest.select("v", "root", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
        moved = dealt.join(copies, ["v", "part"])
    else:
        moved = ends.join(smallest, "v")
    if to_larger:
        moved = moved.where("near > v").select(F.col("near").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("near").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select(F.col("v").alias("a"), F.col("root").alias("b"))
        )
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, root) for every vertex of the links (a, b); root is the smallest of its component.

    Links first move from each vertex's larger neighbours to its smallest one,
    then from its smaller ones, until every component is a star. This takes about
    the logarithm of the longest path in rounds, each written once. A vertex with
    more than ``HOT_LINKS`` links has them dealt to several tasks. An empty graph has
    no vertices.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    count, state = edges.count(), None
    while True:
        split = count > HOT_LINKS
        edges = materialize(_star(_star(edges, True, split), False, split))
        last, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            break
        count = state[0]
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(roots)


def with_components(rows: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """Add component_id to rows of (doc_id, key): the smallest doc_id whose key links reach from the row's.

    Rows of equal keys belong together; a row with a null key is on its own. However
    many rows share a key or a component, none of them gathers in one task.
    """
    own = materialize(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("doc_id").alias("smallest")))
    own = own.join(connected_components(links).toDF(key, "root"), key, "left").withColumn("root", F.coalesce("root", key))
    reached = own.groupBy(F.col("root").alias("group")).agg(F.min("smallest").alias("component_id"))
    own = keyed_join(own, reached, ["root"], ["group"], "left", JOINS).select(F.col(key).alias("held"), "component_id")
    found = keyed_join(rows, own, [key], ["held"], "left", JOINS).drop("held")
    return found.withColumn("component_id", F.coalesce("component_id", "doc_id"))
