"""Forgetting members: their codes leave the stored history, its dimension and its enrichment.

A forgotten member's sales stay, without the member's code; the member's dimension
rows go. The enriched history then shows those sales as it shows anonymous ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy, hot_key_counts, keyed_join, small_sides
from starskew.plans.backfill import backfill
from starskew.plans.enrich import Dimensions
from starskew.plans.spec import JoinSpec
from starskew.sinks.storage import materialize
from starskew.sinks.tables import write_partitions
from starskew.sources.partitions import PartitionValue, any_partition

_CODE = "_forgotten"


def inactive_members(fact: DataFrame, member: str, time: str, before: datetime) -> DataFrame:
    """The members whose every row has a time, and one earlier than ``before``. NULL is no member."""
    old = F.coalesce(F.col(time) < F.lit(before).cast(fact.schema[time].dataType), F.lit(False))
    return fact.where(F.col(member).isNotNull()).groupBy(member).agg(F.min(old).alias("_old")).where("_old").select(member)


def forget_members(
    spark: SparkSession,
    members: DataFrame,
    fact: DataFrame,
    fact_path: str,
    dims: Dimensions,
    table: str,
    table_path: str,
    spec: JoinSpec,
    part_cols: Sequence[str],
    enriched_path: str,
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
) -> list[PartitionValue]:
    """Take ``members`` out of the stored fact, dimension ``table`` and the enriched history.

    ``members`` has one column of distinct codes, named like the fact's. ``fact`` and
    ``dims[table]`` are what ``fact_path`` and ``table_path`` hold, the fact partitioned by
    ``part_cols``. Only partitions with a sale of these members are written; their values
    are returned.

    The changed rows are first written beside the tables, free of forgotten codes, and
    then copied over them: dimension, enriched history, fact. Until the last copy the
    fact still names the members, so a run that was cut short can be repeated. (If it was
    cut short while replacing the dimension, restore that from the copy in the
    session's shared folder first.) Forgotten codes are kept in executors' caches only, for the
    time of the run. Left joins only: with these, no partition of the output can become empty.
    """
    if any(join.how != "left" for join in spec.joins):
        raise ValueError("members can be forgotten only under left joins")
    (member,) = members.columns
    codes = {key for j in spec.joins if j.table == table for s, key in zip(j.source_keys, j.target_keys) if s == member}
    if len(codes) != 1:
        raise ValueError(f"{table} must be joined on {member} through one column, not {sorted(codes)}")
    (code,) = codes
    exact = policy.with_null_match("safe")
    forgotten = members.toDF(_CODE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        small = small_sides([forgotten], exact)[0]

        def meet(rows: DataFrame, key: str, how: str) -> DataFrame:
            # Hot keys are counted anew instead of written: they may be forgotten codes.
            counts = None if small else hot_key_counts(rows, [[key]], exact, write=False)[0]
            return keyed_join(rows, forgotten, [key], [_CODE], how, exact, key_counts=counts, right_small=small)

        sales = meet(fact.select(*dict.fromkeys([*part_cols, member])), member, "left_semi")
        # The partition list: one short row for each partition.
        partitions = [row.asDict() for row in sales.select(*part_cols).distinct().collect()]
        if not partitions:
            return []
        remaining = materialize(meet(dims[table], code, "left_anti"))
        marked = meet(fact.where(any_partition(partitions)), member, "left")
        cleared = F.when(F.col(_CODE).isNull(), F.col(member)).alias(member)
        changed = marked.select(*[cleared if c == member else c for c in fact.columns])
        if not small:  # the join has mixed the partitions
            changed = changed.hint("rebalance", *part_cols)
        changed = materialize(changed)
    finally:
        forgotten.unpersist()

    remaining.write.mode("overwrite").parquet(table_path)
    current = {join.table: dims[join.table] for join in spec.joins} | {table: remaining}
    backfill(changed, current, spec, part_cols, enriched_path, keep=keep, policy=policy)
    write_partitions(changed, fact_path, part_cols, dealt=True)
    return partitions
