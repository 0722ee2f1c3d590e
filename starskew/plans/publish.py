"""Enriching a catalog table by name and publishing the results in a chosen database."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy
from starskew.plans.auto import detect_hot_keys, resolve_spec
from starskew.plans.enrich import Dimensions, build_key_lookup, lookup_keys, skew_aware_stages
from starskew.plans.spec import JoinSpec
from starskew.sinks.releases import Releases
from starskew.sinks.tables import StageNames, keyed_lookup, materialize_stages, refuse_taken
from starskew.sources.partitions import scan_latest_catalog_partition
from starskew.sources.tables import TableSet


def publish_enrichment(
    spark: SparkSession,
    table: str,
    spec: JoinSpec | DataFrame,
    database: str,
    overwrite: bool = False,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> StageNames:
    """Enrich the newest partition of ``table`` and save its three stage tables in ``database``.

    ``table`` may be qualified (``sales.fact_pos_txn``); the dimensions are looked
    up beside it. Partition columns, their types and the newest partition come
    from the catalog. A bad specification, or a taken name without ``overwrite``,
    stops the run before it reads the fact or changes a table.
    """
    spec = resolve_spec(spec)
    names = StageNames.for_fact(table, database)
    if not overwrite:
        refuse_taken(spark, names)
    dims = TableSet(spark, database=table.rpartition(".")[0] or None)
    part = scan_latest_catalog_partition(spark, table)
    _, hot = detect_hot_keys(part, spec)
    lookup, result = skew_aware_stages(part, dims, spec, hot, policy=policy)
    keys = lookup_keys(spec, hot)
    if lookup is None and keys:
        lookup = build_key_lookup(part, dims, spec, hot, policy)
    return materialize_stages(spark, lookup, keys, result, table, database, overwrite)


def publish_release(
    releases: Releases,
    source: str,
    part: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    base_table: str,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> int:
    """Enrich the fact rows ``part`` and publish the three stage tables as one release.

    ``source`` names the rows and what they are enriched with: a run that stopped
    halfway is finished by the next one of the same source. Returns the release number.
    """
    keys = lookup_keys(spec, hot_keys)

    @cache
    def stages() -> tuple[DataFrame, DataFrame]:
        lookup, result = skew_aware_stages(part, dims, spec, hot_keys, policy=policy)
        if lookup is None and keys:
            lookup = build_key_lookup(part, dims, spec, hot_keys, policy)
        elif lookup is None:
            lookup = part.sparkSession.range(1).select(F.lit("").alias("concated"))
        return lookup, result

    names = StageNames.for_fact(base_table)
    makers = {
        names.lookup: lambda: stages()[0],
        names.keyed_lookup: lambda: keyed_lookup(stages()[0], keys),
        names.result: lambda: stages()[1],
    }
    return releases.publish(source, makers)
