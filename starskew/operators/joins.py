"""Equi-joins on nullable keys that stay balanced when a few keys dominate.

``keyed_join`` picks one of three physical shapes, always with the same rows:

1. **Broadcast** the right side when a bounded probe proves it small (row count
   and value bytes under the policy's limits). The large side is never shuffled.
2. **Salted shuffle join** otherwise. Keys of the left side holding more rows
   than ``hot_key_rows`` are found with a map-side-combined count; their left
   rows are spread over several salt buckets by their place in the source files
   and the few matching right rows are copied once per bucket. A key holding a third of all
   rows is then split over many tasks instead of landing in one.
   If the left side is cheap to read twice, hot keys meet their few right rows by
   broadcast instead, and only rows of other keys are shuffled.
3. Right and full joins become an inner (or left) join of shape 1 or 2 plus
   the right rows no left key meets, found against the left's distinct keys;
   copying right rows for salt would otherwise duplicate unmatched ones.

Streams join without salting (a micro-batch bounds any task), broadcasting
only sides proven small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.functions.keys import fill_missing, keys_match
from starskew.sinks.storage import materialize
from starskew.sources.sampling import row_bytes

# Join types accepted by the specification, mapped to Spark's names.
JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "left outer": "left",
    "right": "right",
    "right outer": "right",
    "full": "full",
    "full outer": "full",
    "semi": "left_semi",
    "left semi": "left_semi",
    "anti": "left_anti",
    "left anti": "left_anti",
}

# Column that tells equal rows apart while hot keys are split.
ROW_PLACE = "__place"

SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")
_BROADCASTABLE = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class JoinPolicy:
    """Limits that decide how a join is executed; they never change its rows.

    ``broadcast_max_rows`` / ``broadcast_max_bytes`` bound a side that may be
    broadcast. ``hot_key_rows`` is the row count above which a left key is
    split, into buckets of about as many rows. ``null_match`` is ``"safe"`` (NULL equals NULL) or
    ``"sentinel"`` (NULL compared as the text MISSING).
    """

    broadcast_max_rows: int = 1_000_000
    broadcast_max_bytes: int = 128 * 1024 * 1024
    hot_key_rows: int = 1_000_000
    salting: bool = True
    null_match: str = "safe"

    def with_null_match(self, null_match: str) -> "JoinPolicy":
        return replace(self, null_match=null_match)


DEFAULT_POLICY = JoinPolicy()


def spark_join_type(join_type: str | None) -> str:
    """Spark's name for a specification join type (case and spaces ignored)."""
    key = " ".join((join_type or "").lower().split())
    if key not in JOIN_TYPES:
        raise ValueError(f"unknown join type {join_type!r}")
    return JOIN_TYPES[key]


def proven_small(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` value bytes."""
    if max_rows <= 0 or max_bytes <= 0:
        return False
    n, b = probe_sizes([df])[0]
    return n <= max_rows and b <= max_bytes


def probe_sizes(frames: Sequence[DataFrame]) -> list[tuple[int, int]]:
    """``(rows, value bytes)`` of each frame, all measured by one job.

    Each frame is counted with a partial aggregate per task, so only one row per
    task is shuffled; a ``limit`` would instead gather up to the limit from every
    task into one. The frames are the projected dimension sides, so the probe
    reads no more than the join itself will.
    """
    if not frames:
        return []
    parts = [
        f.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(row_bytes(f.columns) + F.lit(16)), F.lit(0)).cast("long").alias("b"),
        ).select(F.lit(i).alias("i"), "n", "b")
        for i, f in enumerate(frames)
    ]
    rows = reduce(lambda a, b: a.unionByName(b), parts).collect()
    found = {r["i"]: (r["n"], r["b"]) for r in rows}
    return [found[i] for i in range(len(frames))]


def small_sides(frames: Sequence[DataFrame], policy: JoinPolicy) -> list[bool]:
    """Which frames are proven small enough to broadcast under ``policy``."""
    if policy.broadcast_max_rows <= 0 or policy.broadcast_max_bytes <= 0:
        return [False] * len(frames)
    return [
        n <= policy.broadcast_max_rows and b <= policy.broadcast_max_bytes
        for n, b in probe_sizes(frames)
    ]


def _key_columns(keys: Sequence[str], policy: JoinPolicy) -> list[F.Column]:
    # Under sentinel matching NULL and the stored sentinel are one key, so they
    # are counted as one; each fact row then meets at most one hot-key row.
    if policy.null_match == "sentinel":
        return [fill_missing(k).alias(k) for k in keys]
    return [F.col(k) for k in keys]


def hot_key_counts(
    df: DataFrame, key_sets: Sequence[Sequence[str]], policy: JoinPolicy, write: bool = True
) -> list[DataFrame]:
    """``(keys..., __rows)`` of the keys holding more than ``hot_key_rows`` rows, per key set.

    All key sets are counted in one pass with grouping sets (one scan, one
    map-side-combined shuffle); only keys above the threshold are kept, at most
    ``rows / hot_key_rows`` of them per set, and with ``write`` they are written
    once so every join reading them shares one computation.
    """
    unique = list(dict.fromkeys(tuple(s) for s in key_sets))
    cols = list(dict.fromkeys(c for s in unique for c in s))
    keyed = df.select(*_key_columns(cols, policy))
    grouped = keyed.groupingSets([list(s) for s in unique], *cols).agg(
        F.count(F.lit(1)).alias("__rows"), F.grouping_id().alias("__gid")
    )
    hot = grouped.where(F.col("__rows") > F.lit(policy.hot_key_rows))
    if write:
        hot = materialize(hot)
    out = {}
    for s in unique:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)
        out[s] = hot.where(F.col("__gid") == F.lit(gid)).select(*s, "__rows")
    return [out[tuple(s)] for s in key_sets]


def salt_buckets(rows: F.Column, policy: JoinPolicy) -> F.Column:
    """Salt buckets for a key holding ``rows`` rows: about ``hot_key_rows`` rows each."""
    return F.ceil(rows / F.lit(policy.hot_key_rows)).cast("long")


def with_row_place(df: DataFrame) -> DataFrame:
    """Add a hash of each row's file and position, the same whenever a task runs again.

    Equal rows get different values, so a hot key's rows spread evenly whatever
    columns are carried. Rows that come from no file are written once first.
    """
    if ROW_PLACE in df.columns:
        return df
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW_PLACE)
    try:
        return df.select(*df.columns, place)
    except AnalysisException:
        return materialize(df).select(*df.columns, place)


def _hot_keys(left: DataFrame, left_keys: Sequence[str], policy: JoinPolicy, key_counts: DataFrame | None):
    """The left keys above ``hot_key_rows`` with their bucket counts.

    They are read from a written table, whose size tells Spark whether to
    broadcast them. ``key_counts`` may supply precomputed ``(keys..., __rows)`` (see
    ``hot_key_counts``); otherwise ``left`` is counted here.
    """
    if key_counts is None:
        key_counts = hot_key_counts(left, [left_keys], policy)[0]
    buckets = salt_buckets(F.col("__rows"), policy)
    hot = key_counts.where(F.col("__rows") > F.lit(policy.hot_key_rows))
    return hot.select(
        *[F.col(k).alias(f"__hot{i}") for i, k in enumerate(left_keys)], buckets.alias("__buckets")
    )


def _hot_keys_apart(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
    policy: JoinPolicy,
    key_counts: DataFrame | None,
    pair_condition: str | None,
) -> DataFrame | None:
    """Join hot keys by broadcast and all others by a plain shuffle.

    Reads ``left`` once for each part. ``None`` if the hot keys or their right rows are
    not proven small.
    """
    hot = _hot_keys(left, left_keys, policy, key_counts).drop("__buckets")

    def met(rows: DataFrame, keys: Sequence[str], some: DataFrame, how: str) -> DataFrame:
        return rows.join(some, keys_match([rows[k] for k in keys], [hot[h] for h in hot.columns], policy.null_match), how)

    right_hot = met(right, right_keys, hot, "left_semi")
    sizes = probe_sizes([hot, right_hot])
    if any(n > policy.broadcast_max_rows or b > policy.broadcast_max_bytes for n, b in sizes):
        return None

    def joined(rows: DataFrame, others: DataFrame, small: bool) -> DataFrame:
        plain = replace(policy, salting=False)
        return keyed_join(rows, others, left_keys, right_keys, how, plain, right_small=small, pair_condition=pair_condition)

    right = right.hint("merge")  # compressed files can make Spark take it for small
    if sizes[0][0] == 0:
        return joined(left, right, False)
    few = F.broadcast(hot)
    cold = joined(met(left, left_keys, few, "left_anti"), right, False)
    return cold.union(joined(met(left, left_keys, few, "left_semi"), right_hot, True))


def _outer_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
    policy: JoinPolicy,
    right_condition: str | None,
    key_counts: DataFrame | None,
    right_small: bool | None,
) -> DataFrame:
    """A right or full join as a skew-safe join plus the unmatched right rows.

    Right = inner join; full = left join; both then add each right row that no
    left key meets (or whose condition fails), with NULL left columns. The
    unmatched rows come from an anti join against the left's *distinct* keys,
    which a map-side-combined aggregate keeps small however hot a key is.
    """
    matched = keyed_join(
        left, right, left_keys, right_keys, "inner" if how == "right" else "left", policy,
        right_condition, key_counts, right_small,
    )
    seen = left.select(*[F.col(k).alias(f"__seen{i}") for i, k in enumerate(left_keys)]).distinct()
    cond = keys_match([right[k] for k in right_keys], [seen[f"__seen{i}"] for i in range(len(left_keys))], policy.null_match)
    if right_condition is not None:
        cond = cond & right[right_condition]
    unmatched = right.join(seen, cond, "left_anti")
    padded = unmatched.select(
        *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left.columns], *right.columns
    )
    return matched.unionByName(padded)


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "left",
    policy: JoinPolicy = DEFAULT_POLICY,
    right_condition: str | None = None,
    key_counts: DataFrame | None = None,
    right_small: bool | None = None,
    pair_condition: str | None = None,
    left_stored: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right`` on keys equal column by column.

    Column names of the two sides must be disjoint. ``how`` is a Spark join type.
    ``right_condition`` names a boolean column of ``right`` that must also hold;
    it is needed only for right and full joins, where an unmatched right row must
    survive (other join types should filter ``right`` beforehand). The left
    side's rows and their multiplicity are preserved exactly as by
    ``left.join(right, cond, how)``, whatever shape is chosen. ``right_small``
    passes the result of an earlier size probe (``small_sides``); without it the
    right side is probed here. ``pair_condition`` is SQL over the columns of both
    sides that a match must also meet; right and full joins do not take one.
    ``left_stored`` tells that ``left`` comes straight from files, so that reading it
    twice costs less than shuffling the rows of its hot keys.
    """
    if pair_condition is not None and how in ("right", "full"):
        raise ValueError(f"a {how} join takes no condition over both rows")
    if how in ("right", "full") and not left.isStreaming:
        return _outer_join(left, right, left_keys, right_keys, how, policy, right_condition, key_counts, right_small)
    cond = keys_match([left[k] for k in left_keys], [right[k] for k in right_keys], policy.null_match)
    if right_condition is not None:
        cond = cond & right[right_condition]
    if pair_condition is not None:
        cond = cond & F.expr(pair_condition)
    if right_small is None and how in _BROADCASTABLE:
        right_small = proven_small(right, policy.broadcast_max_rows, policy.broadcast_max_bytes)
    if how in _BROADCASTABLE and right_small:
        return left.join(F.broadcast(right), cond, how)
    if how not in SALTABLE_JOINS or not policy.salting or left.isStreaming:
        return left.join(right, cond, how)

    if left_stored and right_condition is None:
        apart = _hot_keys_apart(left, right, left_keys, right_keys, how, policy, key_counts, pair_condition)
        if apart is not None:
            return apart

    kept = left.columns
    left = with_row_place(left)
    hot = _hot_keys(left, left_keys, policy, key_counts)
    hot_names = [f"__hot{i}" for i in range(len(left_keys))]
    left_hot = left.join(hot, keys_match([left[k] for k in left_keys], [F.col(h) for h in hot_names], policy.null_match), "left")
    left_salted = left_hot.withColumn(
        "__lsalt",
        F.when(F.col("__buckets").isNull(), F.lit(0).cast("long")).otherwise(
            F.pmod(F.col(ROW_PLACE), F.col("__buckets"))
        ),
    ).drop("__buckets", *hot_names)
    right_hot = right.join(hot, keys_match([right[k] for k in right_keys], [F.col(h) for h in hot_names], policy.null_match), "left")
    right_salted = right_hot.withColumn(
        "__rsalt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("__buckets"), F.lit(1).cast("long")) - 1))
    ).drop("__buckets", *hot_names)
    cond = keys_match(
        [left_salted[k] for k in left_keys], [right_salted[k] for k in right_keys], policy.null_match
    ) & (left_salted["__lsalt"] == right_salted["__rsalt"])
    if right_condition is not None:
        cond = cond & right_salted[right_condition]
    if pair_condition is not None:
        cond = cond & F.expr(pair_condition)
    joined = left_salted.join(right_salted, cond, how)
    return joined.drop("__lsalt", "__rsalt", *({ROW_PLACE} - set(kept)))
