"""A key lookup that is stored between runs and resolves each key combination once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.functions.keys import keys_match
from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy
from starskew.plans.backfill import complete_partitions
from starskew.plans.enrich import (
    COMBINATION_ROWS,
    Dimensions,
    apply_joins,
    dimension_sizes,
    fact_frame,
    hot_joins,
    join_lookup_back,
    lookup_keys,
    public_lookup,
    rewrite_applies,
)
from starskew.plans.spec import JoinSpec
from starskew.sinks.storage import materialize, run_id
from starskew.sinks.tables import write_partitions
from starskew.sources.partitions import PartitionValue, any_partition

# The first partition that holds a combination.
_FIRST = "_first"


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The lookup's finished parts; a part that a stopped run left behind is not listed and never read."""
    try:
        parts = [row["part"] for row in spark.read.parquet(f"{path}/parts").collect()]
    except AnalysisException:
        return None
    return spark.read.parquet(*[f"{path}/{part}" for part in parts])


def _on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on keys of the same names, NULL equal to NULL, keeping the left side's."""
    renamed = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    same = keys_match([left[k] for k in keys], [renamed[f"_r_{k}"] for k in keys], "safe")
    return left.join(renamed, same, how).drop(*[f"_r_{k}" for k in keys])


def enrich_with_stored_lookup(
    spark: SparkSession,
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    part_cols: Sequence[str],
    path: str,
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
    partitions_per_step: int = 12,
) -> DataFrame:
    """Enrich the pending partitions of ``fact`` from a lookup kept at ``path``, and return the lookup.

    Partitions are loaded oldest first, a few at a time. Only key combinations that
    the lookup lacks meet the dimensions; they are added to it before their
    partitions are written to ``path``/enriched. So next month's run joins only what
    is new in it, and loading a partition again adds nothing. ``path`` serves one
    specification and one state of the dimensions (see ``enrichment_rules``).

    The enriched rows are those of ``star_join``. The lookup has the columns of
    ``build_key_lookup``, then ``first_<column>`` for each partition column: the
    partition with which a combination was loaded first. Under inner joins a
    combination without a match is not stored, but tried again.
    """
    if policy.null_match != "safe" or not rewrite_applies(spec, hot_keys):
        raise ValueError("a stored lookup needs NULL-safe keys, a join on a hot key, and no right, full or two-sided join")
    keys, small = lookup_keys(spec, hot_keys), dimension_sizes(spec, dims, policy)
    kept = list(dict.fromkeys([*keep, *part_cols]))

    def write(partitions: list[PartitionValue]) -> None:
        rows = fact_frame(fact.where(any_partition(partitions)), spec, kept)
        first = F.min(F.struct(*part_cols)).alias(_FIRST)
        met = materialize(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(COMBINATION_ROWS), first))
        known = _stored(spark, f"{path}/lookup")
        new = met if known is None else materialize(_on_keys(met, known.select(*keys), keys, "left_anti"))
        part = run_id()
        resolved = apply_joins(new.drop(COMBINATION_ROWS), spec, hot_joins(spec, hot_keys), dims, policy, small)
        resolved.write.parquet(f"{path}/lookup/{part}")
        spark.createDataFrame([(part,)], "part string").coalesce(1).write.mode("append").parquet(f"{path}/lookup/parts")

        lookup = _stored(spark, f"{path}/lookup").drop(_FIRST)
        counts = met.select(*keys, F.col(COMBINATION_ROWS).alias("__rows"))
        enriched = join_lookup_back(rows, lookup, dims, spec, hot_keys, kept, policy, small, counts, dealt=part_cols)
        write_partitions(enriched, f"{path}/enriched", part_cols, dealt=True)

    complete_partitions(spark, fact, part_cols, f"{path}/enriched", write, partitions_per_step)
    lookup = _stored(spark, f"{path}/lookup")
    if lookup is None:  # a fact without rows
        empty = fact.select(*keys, F.struct(*part_cols).alias(_FIRST)).limit(0)
        lookup = apply_joins(empty, spec, hot_joins(spec, hot_keys), dims, policy, small)
    return public_lookup(lookup, spec, hot_keys, [F.col(f"{_FIRST}.{c}").alias(f"first_{c}") for c in part_cols])
