"""Enriching many partitions: full backfills, single-partition reruns, increments."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy, keyed_join
from starskew.operators.reports import multiset_difference
from starskew.plans.enrich import Dimensions, fact_frame, star_join
from starskew.plans.spec import JoinSpec
from starskew.sinks.storage import materialize, source_tag
from starskew.sinks.tables import replace_partition, write_partitions
from starskew.sources.partitions import PartitionValue, any_partition, list_partitions

# Name of the folder, inside an incremental output, recording finished partitions.
# Spark's file readers skip names starting with "_", so it never mixes with data.
COMPLETED_FOLDER = "_completed_partitions"


def enrich_partitions(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    part_cols: Sequence[str],
    partitions: Sequence[Mapping[str, Any]] | None = None,
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
    dealt: bool = False,
) -> DataFrame:
    """Enrich the rows of ``partitions`` (all rows when ``None``).

    Output: ``keep``, the partition columns, then the attributes in spec order.
    With ``dealt``, each task gets rows of few partitions, ready to be written.
    The partition filter is a literal predicate, so only those partitions are read.
    """
    rows = fact
    if partitions is not None:
        rows = fact.where(any_partition(partitions))
    kept = list(dict.fromkeys([*keep, *part_cols]))
    return star_join(rows, dims, spec, keep=kept, policy=policy, dealt=part_cols if dealt else ())


def backfill(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    part_cols: Sequence[str],
    path: str,
    partitions: Sequence[Mapping[str, Any]] | None = None,
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
) -> None:
    """Enrich ``partitions`` (default all) and write them to ``path`` partitioned like the fact.

    A rerun replaces exactly the partitions it writes.
    """
    enriched = enrich_partitions(fact, dims, spec, part_cols, partitions, keep, policy, dealt=True)
    write_partitions(enriched, path, part_cols, dealt=True)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def partition_states(fact: DataFrame, part_cols: Sequence[str]) -> DataFrame:
    """Each partition with its row count and a checksum of the files it comes from.

    Reads only the partition columns and file metadata. A partition whose rows
    arrived late, went away or were rewritten gets another state. Rows that come
    from no file are told apart by their count alone.
    """
    rows = F.count(F.lit(1)).alias("source_rows")
    file = F.xxhash64("_metadata.file_path", "_metadata.file_modification_time")
    try:
        return fact.groupBy(*part_cols).agg(rows, F.sum(F.pmod(file, F.lit(1 << 31))).alias("source_files"))
    except AnalysisException:
        return fact.groupBy(*part_cols).agg(rows, F.lit(0).cast("long").alias("source_files"))


def completed_partitions(spark: SparkSession, path: str, part_cols: Sequence[str]) -> list[tuple]:
    """Partitions complete in the output at ``path``, each with the state it was enriched from."""
    markers = _read_or_none(spark, f"{path}/{COMPLETED_FOLDER}")
    if markers is None:
        return []
    state = F.max_by(F.struct("source_rows", "source_files"), "completed_at").alias("state")
    return [tuple(r) for r in markers.groupBy(*part_cols).agg(state).select(*part_cols, "state.*").collect()]


def enrichment_rules(spec: JoinSpec, dims: Dimensions, policy: JoinPolicy = DEFAULT_POLICY) -> str:
    """A short tag that changes with the specification, how keys match, and the dimensions.

    Dimensions are told apart by their files and row counts, or by their rows if they
    come from no file. Partitions enriched under another tag are out of date.
    """

    def marks(table: str) -> DataFrame:
        rows = dims[table]
        try:
            mark = rows.select(F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias("mark"))
        except AnalysisException:
            mark = rows.select(F.xxhash64(*rows.columns).alias("mark"))
        return mark.agg(F.lit(table), F.count("*"), F.coalesce(F.sum(F.pmod("mark", F.lit(1 << 31))), F.lit(0)))

    tables = sorted({join.table for join in spec.joins})
    states = sorted(map(tuple, reduce(DataFrame.union, map(marks, tables)).collect())) if tables else []
    return source_tag(repr((spec, policy.null_match, states)))


def complete_partitions(
    spark: SparkSession,
    fact: DataFrame,
    part_cols: Sequence[str],
    path: str,
    write: Callable[[list[PartitionValue]], None],
    partitions_per_step: int = 12,
) -> list[tuple]:
    """Have ``write`` fill the output at ``path`` with the fact partitions that it does not hold as they are now.

    The partition list (metadata, one short row per partition) is compared with
    the completion records; a partition that changed since then counts as
    pending. ``write`` gets a few pending partitions at a time, oldest first, and must
    replace what the output holds of them; only then are they recorded as complete.
    So a step cut short by a failure leaves nothing that a rerun would duplicate, and
    unchanged partitions are never rewritten. Returns the partitions written.
    """
    if partitions_per_step < 1:
        raise ValueError("partitions_per_step must be at least 1")
    present = [tuple(r) for r in partition_states(fact, part_cols).sort(*part_cols).collect()]
    done = set(completed_partitions(spark, path, part_cols))
    pending = [p for p in present if p not in done]
    schema = T.StructType([fact.schema[c] for c in part_cols]).add("source_rows", "long").add("source_files", "long")
    for i in range(0, len(pending), partitions_per_step):
        step = pending[i : i + partitions_per_step]
        write([dict(zip(part_cols, p, strict=False)) for p in step])
        marks = spark.createDataFrame([list(p) for p in step], schema).withColumn("completed_at", F.current_timestamp())
        marks.write.mode("append").parquet(f"{path}/{COMPLETED_FOLDER}")
    return [p[: len(part_cols)] for p in pending]


def enrich_new_partitions(
    spark: SparkSession,
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    part_cols: Sequence[str],
    path: str,
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
    partitions_per_step: int = 12,
) -> list[tuple]:
    """Enrich the fact partitions that ``path`` does not yet hold as they are now (``complete_partitions``).

    ``path`` serves one specification and one state of the dimensions; put their
    ``enrichment_rules`` into it to start afresh when they change. A partition that
    left the fact stays in the output until a reader leaves it out
    (``in_partitions``). Returns the partitions written by this run.
    """

    def write(partitions: list[PartitionValue]) -> None:
        backfill(fact, dims, spec, part_cols, path, partitions, keep, policy)

    return complete_partitions(spark, fact, part_cols, path, write, partitions_per_step)


def rerun_partition(
    spark: SparkSession,
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    part_cols: Sequence[str],
    path: str,
    partition: Mapping[str, Any],
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
) -> T.StructType:
    """Re-enrich one partition, replace exactly that partition of the output, and return the output's schema.

    If the fact no longer holds the partition, the output's copy is removed
    rather than left stale; the output may then hold no row to take a schema from.
    """
    enriched = enrich_partitions(fact, dims, spec, part_cols, [partition], keep, policy)
    replace_partition(spark, enriched, path, part_cols, partition)
    return enriched.schema


def refresh_for_late_rows(
    spark: SparkSession,
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    part_cols: Sequence[str],
    path: str,
    table: str,
    arrived: DataFrame,
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Bring the output at ``path`` up to date after rows ``arrived`` in dimension ``table``.

    ``dims`` holds the arrived rows too; the output holds the enrichment without them.
    Only fact rows that meet an arrived key can change, so only these are enriched
    both ways and compared, and only partitions whose rows then differ are written.
    Returns each enriched row whose number of occurrences
    changed, with ``change`` (after minus before). Left and inner joins only: with
    these, late dimension rows never leave a partition empty.
    """
    joins = [j for j in spec.joins if j.table == table]
    if any(j.how not in ("left", "inner") for j in joins):
        raise ValueError("only left and inner joins can be refreshed for late dimension rows")
    columns = [*dict.fromkeys([*keep, *part_cols]), *spec.output_names]
    rest = fact_frame(fact, spec, list(dict.fromkeys([*keep, *part_cols])))
    touched = rest.limit(0)
    for join in joins:
        keys = [f"_late{i}" for i in range(len(join.target_keys))]
        late = arrived.where(join.filter or "true").select(*join.target_keys).distinct().toDF(*keys)
        touched = touched.unionByName(keyed_join(rest, late, list(join.source_keys), keys, "left_semi", policy))
        if join is not joins[-1]:  # a row that meets several joins counts once
            rest = keyed_join(rest, late, list(join.source_keys), keys, "left_anti", policy)
    touched = materialize(touched)
    earlier = {j.table: dims[j.table] for j in spec.joins} | {table: dims[table].exceptAll(arrived)}
    before, after = (
        enrich_partitions(touched, some, spec, part_cols, keep=keep, policy=policy) for some in (earlier, dims)
    )
    counts = multiset_difference(before, after, columns, "_before", "_after")
    changes = materialize(counts.select(*columns, (F.col("_after") - F.col("_before")).alias("change")))
    # The partition list: one short row for each partition.
    stale = [row.asDict() for row in changes.select(*part_cols).distinct().collect()]
    if stale:
        backfill(fact, dims, spec, part_cols, path, stale, keep, policy)
    return changes


def in_partitions(rows: DataFrame, fact: DataFrame, part_cols: Sequence[str]) -> DataFrame:
    """The rows of partitions that the fact holds now, NULL partition values included.

    The partition list has one short row for each, but Spark judges its size by the
    fact's; without the broadcast it would shuffle all rows.
    """
    held = list_partitions(fact, part_cols).toDF(*[f"_held_{c}" for c in part_cols])
    same = [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in part_cols]
    return rows.join(F.broadcast(held), same, "left_semi")
