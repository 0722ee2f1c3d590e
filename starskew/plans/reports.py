"""Per-join reports that tell whether an enrichment will behave.

Each report works on *key counts*: the fact reduced to one row per distinct
join key with its row count (a map-side-combined aggregate), matched against
the dimension's distinct keys. No fact row is joined to a dimension row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy, hot_key_counts, keyed_join, salt_buckets, small_sides
from starskew.plans.enrich import Dimensions, build_key_lookup, lookup_keys, star_join
from starskew.plans.spec import JoinSpec, SpecJoin
from starskew.sinks.storage import materialize


def _key_counts_by_join(fact: DataFrame, spec: JoinSpec) -> dict[str, DataFrame]:
    """``(source keys..., __rows)`` per join, all counted in one pass and written once.

    One grouping-sets aggregate over the fact covers every join's key set
    (joins sharing keys share a set), so the reports read the fact once
    instead of once per join.
    """
    unique = list(dict.fromkeys(tuple(j.source_keys) for j in spec.joins))
    if not unique:
        return {}
    cols = list(dict.fromkeys(c for s in unique for c in s))
    grouped = materialize(
        fact.select(*cols)
        .groupingSets([list(s) for s in unique], *cols)
        .agg(F.count(F.lit(1)).alias("__rows"), F.grouping_id().alias("__gid"))
    )
    out = {}
    for j in spec.joins:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in j.source_keys)
        out[j.alias] = grouped.where(F.col("__gid") == F.lit(gid)).select(*j.source_keys, "__rows")
    return out


def _key_text(cols: Sequence[str]) -> F.Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _without_joins(columns: str) -> DataFrame:
    """The empty report of a specification that only passes fact columns through."""
    return SparkSession.active().createDataFrame([], columns)


def _dimension_keys(spec: JoinSpec, join: SpecJoin, dims: Dimensions) -> tuple[DataFrame, list[str]]:
    """The join's dimension rows that pass its filter, keys under private names."""
    d = dims[join.table]
    if join.filter:
        d = d.where(F.expr(join.filter))
    keys = [f"_dk{i}" for i in range(len(join.target_keys))]
    return d.select(*[d[t].alias(k) for t, k in zip(join.target_keys, keys)]), keys


def _distinct_dimension_keys(spec: JoinSpec, dims: Dimensions, policy: JoinPolicy):
    """Per join: its eligible distinct dimension keys, their names, and whether they are small.

    All joins' key sets are size-probed by one job.
    """
    frames = []
    for join in spec.joins:
        dk, keys = _dimension_keys(spec, join, dims)
        frames.append((dk.select(*keys).distinct(), keys))
    flags = small_sides([f for f, _ in frames], policy)
    return [(f, k, small) for (f, k), small in zip(frames, flags)]


def enrichment_match_rates(
    fact: DataFrame, dims: Dimensions, spec: JoinSpec, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Share of fact rows finding at least one dimension row, per join."""
    if not spec.joins:
        return _without_joins("join_alias string, join_table string, fact_rows long, matched_rows long, match_rate double")
    frames = []
    counts = _key_counts_by_join(fact, spec)
    for join, (dk, keys, small) in zip(spec.joins, _distinct_dimension_keys(spec, dims, policy)):
        kc = counts[join.alias]
        matched = keyed_join(kc, dk, list(join.source_keys), keys, "left_semi", policy, right_small=small)
        a = kc.agg(F.sum("__rows").alias("fact_rows")).select(
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"), F.lit(0).cast("long").alias("matched_rows")
        )
        b = matched.agg(F.sum("__rows").alias("m")).select(
            F.lit(0).cast("long").alias("fact_rows"), F.coalesce("m", F.lit(0)).cast("long").alias("matched_rows")
        )
        row = a.unionByName(b).agg(F.sum("fact_rows").alias("fact_rows"), F.sum("matched_rows").alias("matched_rows"))
        frames.append(
            row.select(
                F.lit(join.alias).alias("join_alias"),
                F.lit(join.table).alias("join_table"),
                F.col("fact_rows").cast("long").alias("fact_rows"),
                F.col("matched_rows").cast("long").alias("matched_rows"),
                F.try_divide(F.col("matched_rows"), F.col("fact_rows").cast("double")).alias("match_rate"),
            )
        )
    return _union(frames)


def orphan_key_report(
    fact: DataFrame, dims: Dimensions, spec: JoinSpec, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Fact key values with no dimension row (after the filter), per join, with row counts."""
    if not spec.joins:
        return _without_joins("join_alias string, key_value string, row_count long")
    frames = []
    counts = _key_counts_by_join(fact, spec)
    for join, (dk, keys, small) in zip(spec.joins, _distinct_dimension_keys(spec, dims, policy)):
        kc = counts[join.alias]
        orphans = keyed_join(kc, dk, list(join.source_keys), keys, "left_anti", policy, right_small=small)
        frames.append(
            orphans.select(
                F.lit(join.alias).alias("join_alias"),
                _key_text(join.source_keys).alias("key_value"),
                F.col("__rows").cast("long").alias("row_count"),
            )
        )
    return _union(frames)


def dimension_duplicate_keys(dims: Dimensions, spec: JoinSpec) -> DataFrame:
    """Dimension key values shared by several eligible rows, per join."""
    if not spec.joins:
        return _without_joins("join_alias string, join_table string, key_value string, dim_rows long")
    frames = []
    for join in spec.joins:
        dk, keys = _dimension_keys(spec, join, dims)
        dup = dk.groupBy(*keys).agg(F.count(F.lit(1)).alias("dim_rows")).where(F.col("dim_rows") > 1)
        frames.append(
            dup.select(
                F.lit(join.alias).alias("join_alias"),
                F.lit(join.table).alias("join_table"),
                _key_text(keys).alias("key_value"),
                F.col("dim_rows").cast("long").alias("dim_rows"),
            )
        )
    return _union(frames)


def join_fanout_report(
    fact: DataFrame, dims: Dimensions, spec: JoinSpec, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rows each join alone adds to the fact because dimension keys repeat.

    For a key with ``n`` fact rows and ``m`` eligible dimension rows a left join
    yields ``n * max(1, m)`` rows, an inner join ``n * m``, a semi join ``n`` if
    ``m > 0`` and an anti join ``n`` if ``m = 0``; right and full joins add the
    dimension rows that meet no fact row.
    """
    if not spec.joins:
        return _without_joins("join_alias string, join_table string, fact_rows long, joined_rows long, extra_rows long")
    frames = []
    counted = []
    for join in spec.joins:
        dk, keys = _dimension_keys(spec, join, dims)
        counted.append((dk.groupBy(*keys).agg(F.count(F.lit(1)).alias("__m")), keys))
    flags = small_sides([dm for dm, _ in counted], policy)
    key_counts = _key_counts_by_join(fact, spec)
    for join, (dm, keys), small in zip(spec.joins, counted, flags):
        kc = key_counts[join.alias]
        paired = keyed_join(kc, dm, list(join.source_keys), keys, "left", policy, right_small=small)
        n, m = F.col("__rows"), F.coalesce(F.col("__m"), F.lit(0))
        per_key = {
            "left": n * F.greatest(m, F.lit(1)),
            "full": n * F.greatest(m, F.lit(1)),
            "inner": n * m,
            "right": n * m,
            "left_semi": F.when(m > 0, n).otherwise(0),
            "left_anti": F.when(m == 0, n).otherwise(0),
        }[join.how]
        a = paired.agg(F.sum(n).alias("fact_rows"), F.sum(per_key).alias("joined_rows")).select(
            F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
            F.coalesce("joined_rows", F.lit(0)).cast("long").alias("joined_rows"),
        )
        parts = [a]
        if join.how in ("right", "full"):
            all_rows = dims[join.table].agg(F.count(F.lit(1)).alias("r")).select(
                F.lit(0).cast("long").alias("fact_rows"), F.col("r").cast("long").alias("joined_rows")
            )
            met = keyed_join(dm, kc.select(*join.source_keys).distinct(), keys, list(join.source_keys), "left_semi", policy)
            met_rows = met.agg(F.sum("__m").alias("r")).select(
                F.lit(0).cast("long").alias("fact_rows"), (-F.coalesce("r", F.lit(0))).cast("long").alias("joined_rows")
            )
            parts += [all_rows, met_rows]
        total = _union(parts).agg(F.sum("fact_rows").alias("fact_rows"), F.sum("joined_rows").alias("joined_rows"))
        frames.append(
            total.select(
                F.lit(join.alias).alias("join_alias"),
                F.lit(join.table).alias("join_table"),
                F.col("fact_rows").cast("long").alias("fact_rows"),
                F.col("joined_rows").cast("long").alias("joined_rows"),
                (F.col("joined_rows") - F.col("fact_rows")).cast("long").alias("extra_rows"),
            )
        )
    return _union(frames)


def lookup_size_report(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """How big the hot-key lookup is next to the fact.

    One row: fact_rows, distinct_combinations, lookup_rows (more than the
    combinations when dimension keys repeat) and combination_ratio.
    """
    keys = lookup_keys(spec, hot_keys)
    zero = F.lit(0).cast("long")
    rows = fact.agg(F.count(F.lit(1)).alias("v")).select(
        F.col("v").alias("fact_rows"), zero.alias("distinct_combinations"), zero.alias("lookup_rows")
    )
    combos = fact.select(*keys).distinct().agg(F.count(F.lit(1)).alias("v")).select(
        zero.alias("fact_rows"), F.col("v").alias("distinct_combinations"), zero.alias("lookup_rows")
    )
    lookup = build_key_lookup(fact, dims, spec, hot_keys, policy).agg(F.count(F.lit(1)).alias("v")).select(
        zero.alias("fact_rows"), zero.alias("distinct_combinations"), F.col("v").alias("lookup_rows")
    )
    total = rows.unionByName(combos).unionByName(lookup).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("fact_rows", "distinct_combinations", "lookup_rows")]
    )
    return total.withColumn(
        "combination_ratio", F.try_divide(F.col("distinct_combinations"), F.col("fact_rows").cast("double"))
    )


def hot_key_split_plan(
    fact: DataFrame, spec: JoinSpec, policy: JoinPolicy = DEFAULT_POLICY, least_rows: int | None = None
) -> DataFrame:
    """Per join, the largest fact keys and the buckets a shuffled join deals them to.

    Lists keys of more than ``least_rows`` fact rows, by default those that are
    split. A key gets ``ceil(rows / hot_key_rows)`` buckets, the same rule
    ``keyed_join`` applies; one bucket means that it stays whole. All joins' keys are counted in one pass.
    Columns: join_alias, key_value, row_count, salt_buckets.
    """
    if not spec.joins:
        return _without_joins("join_alias string, key_value string, row_count long, salt_buckets int")
    listed = replace(policy, hot_key_rows=policy.hot_key_rows if least_rows is None else least_rows)
    counts = hot_key_counts(fact, [j.source_keys for j in spec.joins], listed)
    frames = [
        c.select(
            F.lit(j.alias).alias("join_alias"),
            _key_text(j.source_keys).alias("key_value"),
            F.col("__rows").cast("long").alias("row_count"),
            salt_buckets(F.col("__rows"), policy).cast("int").alias("salt_buckets"),
        )
        for j, c in zip(spec.joins, counts)
    ]
    return _union(frames)


def enrichment_by_partition(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    part_cols: Sequence[str],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Rows in and rows out per partition of the enrichment of every partition.

    Columns: the partition columns, fact_rows, enriched_rows and fanout
    (enriched_rows / fact_rows). A partition whose fan-out moves between runs
    points at changed dimension keys. Both counts are map-side-combined
    aggregates keyed by partition, joined on the few partition rows.
    """
    zero = F.lit(0).cast("long")
    rows_in = fact.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("fact_rows")).select(
        *part_cols, "fact_rows", zero.alias("enriched_rows")
    )
    enriched = star_join(fact, dims, spec, keep=list(part_cols), policy=policy)
    rows_out = enriched.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("enriched_rows")).select(
        *part_cols, zero.alias("fact_rows"), "enriched_rows"
    )
    total = rows_in.unionByName(rows_out).groupBy(*part_cols).agg(
        F.sum("fact_rows").cast("long").alias("fact_rows"), F.sum("enriched_rows").cast("long").alias("enriched_rows")
    )
    return total.withColumn("fanout", F.try_divide(F.col("enriched_rows"), F.col("fact_rows").cast("double")))
