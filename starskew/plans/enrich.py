"""Enrichment plans: the plain star join and the skew-aware rewrite.

Both apply the specification's joins to fact rows and return the same rows.

*Plain star join* -- each join is applied to the fact.

*Skew-aware rewrite* -- joins on hot keys are applied once per distinct
combination of those keys (the **key lookup**), and the lookup is joined back
to the fact in a single join; the other joins are applied directly. Because a
fact with billions of rows usually holds far fewer key combinations, the
dimensions meet a small table instead of the fact.

A star's joins all key on fact columns, so for left, inner, semi and anti joins
the order of joins does not change the rows; the rewrite relies on that. A
specification with a right or full join is therefore run plainly.

Every join is a ``keyed_join`` and is balanced under skew (see
``starskew.operators.joins``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.functions.keys import fill_missing
from starskew.operators.joins import (
    DEFAULT_POLICY,
    ROW_PLACE,
    SALTABLE_JOINS,
    JoinPolicy,
    hot_key_counts,
    keyed_join,
    small_sides,
    with_row_place,
)
from starskew.plans.spec import JoinSpec, SpecError, SpecJoin
from starskew.sinks.storage import materialize

Dimensions = Mapping[str, DataFrame]

_FILTER_IN_CONDITION = ("right", "full")
# These only remove fact rows, so they come before joins that shuffle.
_FILTERING = ("left_semi", "left_anti")
COMBINATION_ROWS = "_lk_rows"
# The dimension's row as a filter over both rows names it.
_DIM_ROW = "dim"


def _key_name(j: int, i: int) -> str:
    return f"_dkey{j}_{i}"


def _attr_name(j: int, attr: str) -> str:
    return f"_d{j}_{attr}"


def _bin_name(j: int) -> str:
    return f"_bin{j}"


def _left_keys(spec: JoinSpec, join: SpecJoin) -> list[str]:
    """The fact columns that a join compares: its keys, and the event's bin if it has bins."""
    return [*join.source_keys, *([_bin_name(spec.joins.index(join))] if join.bins else [])]


@dataclass(frozen=True)
class _Prepared:
    index: int
    join: SpecJoin
    frame: DataFrame
    keys: list[str]
    condition: str | None


def _check_filter(dim: DataFrame, join: SpecJoin) -> None:
    """A join's filter must be a predicate over its own dimension's columns."""
    try:
        dim.select(F.expr(join.filter))
    except AnalysisException as err:
        raise SpecError(
            f"filter of join {join.alias!r} must use only columns of {join.table}: {join.filter!r}"
        ) from err


def _prepare(spec: JoinSpec, join: SpecJoin, dims: Dimensions) -> _Prepared:
    """The dimension projected to its keys and attributes under private names.

    The filter is applied to the dimension beforehand, which equals a condition
    in ``ON`` for joins that keep only the fact's side; for right and full joins
    it becomes a boolean column checked in the join condition.
    """
    j = spec.joins.index(join)
    d = dims[join.table]
    condition = None
    extra = []
    if join.filter:
        _check_filter(d, join)
        if join.how in _FILTER_IN_CONDITION:
            condition = f"_dok{j}"
            extra.append(F.coalesce(F.expr(join.filter), F.lit(False)).alias(condition))
        else:
            d = d.where(F.expr(join.filter))
    keys = [_key_name(j, i) for i in range(len(join.target_keys))]
    frame = d.select(
        *[d[t].alias(k) for t, k in zip(join.target_keys, keys)],
        *[d[a].alias(_attr_name(j, a)) for a in join.attributes],
        *([F.struct(*join.pair_columns).alias(_DIM_ROW)] if join.pair_filter else []),
        *([F.explode(join.bins.of_period()).alias(_key_name(j, len(keys)))] if join.bins else []),
        *extra,
    )
    if join.bins:
        keys.append(_key_name(j, len(keys)))
    return _Prepared(j, join, frame, keys, condition)


def _apply_prepared(
    left: DataFrame,
    left_keys: list[str],
    p: _Prepared,
    policy: JoinPolicy,
    small: bool | None,
    key_counts: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    join = p.join
    out = keyed_join(
        left, p.frame, left_keys, p.keys, join.how, policy, p.condition,
        key_counts=key_counts, right_small=small, pair_condition=join.pair_filter, left_stored=stored,
    )
    return out.drop(*p.keys, *([p.condition] if p.condition else []), *([_DIM_ROW] if join.pair_filter else []))


def dimension_sizes(spec: JoinSpec, dims: Dimensions, policy: JoinPolicy = DEFAULT_POLICY) -> dict[str, bool]:
    """Whether each join's dimension side is proven small enough to broadcast.

    One job over the dimensions only, so it may run while the fact is still
    being examined; pass the result to ``skew_aware_join(small=...)``.
    """
    return _probe(spec, spec.joins, dims, policy)


def _probe(spec: JoinSpec, joins: Sequence[SpecJoin], dims: Dimensions, policy: JoinPolicy) -> dict[str, bool]:
    """Whether each join's dimension side is proven small; one job for all of them."""
    prepared = [_prepare(spec, j, dims) for j in joins]
    return dict(zip([j.alias for j in joins], small_sides([p.frame for p in prepared], policy)))


def apply_joins(
    left: DataFrame,
    spec: JoinSpec,
    joins: Sequence[SpecJoin],
    dims: Dimensions,
    policy: JoinPolicy,
    small: dict[str, bool] | None = None,
    key_source: DataFrame | None = None,
    dealt: Sequence[str] = (),
) -> DataFrame:
    """Apply ``joins``, those that shuffle the fact before those that widen it.

    Right and full joins keep every join in the given order; other joins give the
    same rows in any. With ``dealt``, rows are rebalanced by these columns after the
    last join that shuffles, so attributes of broadcast dimensions never travel.

    Their dimensions are size-probed in one job unless ``small`` already tells.
    Joins that will shuffle get their hot keys from one grouping-sets count of
    ``key_source`` (default: the incoming rows), written once, so no join
    recounts the joins before it. The first of them finds the rows as they are stored
    and shuffles only those without a hot key.
    """
    if small is None:
        small = _probe(spec, joins, dims, policy)
    salted = [
        j for j in joins
        if not small[j.alias] and j.how in SALTABLE_JOINS and policy.salting and not left.isStreaming
    ]
    bins = {_bin_name(spec.joins.index(j)): j.bins.of_event() for j in joins if j.bins}
    if bins:
        left = left.withColumns(bins)
    source = left if key_source is None else key_source.withColumns(bins)
    counts = (
        dict(zip([j.alias for j in salted], hot_key_counts(source, [_left_keys(spec, j) for j in salted], policy)))
        if salted
        else {}
    )
    if salted:
        left = with_row_place(left)  # once, while the rows still know their files
    late, stored = [], None
    if all(j.how in SALTABLE_JOINS for j in joins):
        stored = salted[0] if salted and key_source is None else None
        late = [j for j in joins if small[j.alias] and j.how not in _FILTERING]
    early = [j for j in joins if j not in late]

    def applied(rows: DataFrame, some: Sequence[SpecJoin]) -> DataFrame:
        for j in some:
            prepared = _prepare(spec, j, dims)
            rows = _apply_prepared(
                rows, _left_keys(spec, j), prepared, policy, small[j.alias], counts.get(j.alias), stored=j is stored
            )
        return rows

    left = applied(left, early).drop(ROW_PLACE)
    if dealt:
        left = left.hint("rebalance", *dealt)
    return applied(left, late).drop(*bins)


def _output_columns(spec: JoinSpec) -> list[F.Column]:
    cols = []
    for o in spec.outputs:
        if o.join_alias is None:
            cols.append(F.col(o.column).alias(o.name))
        else:
            j = [x.alias for x in spec.joins].index(o.join_alias)
            cols.append(F.col(_attr_name(j, o.column)).alias(o.name))
    return cols


def fact_frame(fact: DataFrame, spec: JoinSpec, keep: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys([*keep, *spec.fact_columns()]))
    return fact.select(*cols)


def star_join_wide(fact: DataFrame, dims: Dimensions, spec: JoinSpec, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every fact column plus every joined attribute (under private names).

    ``select_attributes`` reduces it to the specification's outputs.
    """
    return apply_joins(fact, spec, spec.joins, dims, policy)


def select_attributes(joined: DataFrame, spec: JoinSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` and the specification's outputs in spec order, nothing else.

    A fact column named by the specification passes through unchanged; rows are
    neither removed nor merged.
    """
    return joined.select(*[F.col(k) for k in keep], *_output_columns(spec))


def star_join(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
    dealt: Sequence[str] = (),
) -> DataFrame:
    """Apply every join of ``spec`` to ``fact``.

    Output: the ``keep`` fact columns as stored, then one column per spec output
    in spec order. Unmatched rows of left joins carry NULL attributes, repeated
    dimension keys repeat the fact row, and joins multiply per fact row. Only
    the needed fact columns are read. ``dealt`` names kept columns by which the rows
    are dealt to tasks (see ``apply_joins``), for writing them partitioned.
    """
    wide = apply_joins(fact_frame(fact, spec, keep), spec, spec.joins, dims, policy, dealt=dealt)
    return select_attributes(wide, spec, keep)


def hot_joins(spec: JoinSpec, hot_keys: Sequence[str]) -> list[SpecJoin]:
    """Joins with at least one key among ``hot_keys``."""
    hot = set(hot_keys)
    return [j for j in spec.joins if hot.intersection(j.source_keys)]


def lookup_keys(spec: JoinSpec, hot_keys: Sequence[str]) -> list[str]:
    """Fact columns keying the lookup: every key of every hot join."""
    keys: list[str] = []
    for j in hot_joins(spec, hot_keys):
        keys += [k for k in j.source_keys if k not in keys]
    return keys


def _lookup(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    policy: JoinPolicy,
    small: dict[str, bool] | None = None,
) -> DataFrame:
    keys = lookup_keys(spec, hot_keys)
    if policy.null_match == "sentinel":
        # NULL and a stored MISSING are one key in this mode, so they must be
        # one combination too, or a fact row would meet the lookup twice.
        cols = [fill_missing(k).alias(k) for k in keys]
    else:
        cols = [F.col(k) for k in keys]
    # The row count of each combination rides along, so the join back can
    # find its hot combinations without reading the fact again.
    cur = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias(COMBINATION_ROWS))
    joins = hot_joins(spec, hot_keys)
    if small is None:
        small = _probe(spec, joins, dims, policy)
    if policy.salting and not fact.isStreaming and any(not small[j.alias] and j.how in SALTABLE_JOINS for j in joins):
        # A dimension too large to broadcast is joined by a salted shuffle that
        # counts the combinations' keys first; writing the combinations once
        # keeps that count from reading the fact again.
        cur = materialize(cur)
    return apply_joins(cur, spec, joins, dims, policy, small)


def public_lookup(lookup: DataFrame, spec: JoinSpec, hot_keys: Sequence[str], more: Sequence[F.Column] = ()) -> DataFrame:
    """The lookup's keys and attributes under their public names, then ``more``."""
    keys = lookup_keys(spec, hot_keys)
    hot_aliases = {j.alias for j in hot_joins(spec, hot_keys)}
    attrs = [c for c, o in zip(_output_columns(spec), spec.outputs) if o.join_alias in hot_aliases]
    return lookup.select(*keys, *attrs, *more)


def build_key_lookup(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """The hot joins applied to the distinct combinations of the hot keys.

    Columns: the lookup's key columns (fact names), then the hot joins'
    attributes in spec order under their output names. A combination without a
    left-join match keeps NULL attributes; repeated dimension keys give several
    rows and are never deduplicated.
    """
    return public_lookup(_lookup(fact, dims, spec, hot_keys, policy), spec, hot_keys)


def join_back(
    fact: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    policy: JoinPolicy = DEFAULT_POLICY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Attach ``lookup`` to every fact row with one join on all ``keys``.

    Keys are compared one by one (NULL matching NULL under the policy), never
    through a concatenated string. Output: ``keep`` fact columns, then every
    non-key lookup column.
    """
    renamed = lookup.select(
        *[F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)], *[c for c in lookup.columns if c not in keys]
    )
    left = fact.select(*dict.fromkeys([*keep, *keys]))
    out = keyed_join(left, renamed, list(keys), [f"_lk{i}" for i in range(len(keys))], how, policy)
    return out.select(*keep, *[c for c in lookup.columns if c not in keys])


def _lookup_frame(
    base: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    policy: JoinPolicy,
    materialize_lookup: bool,
    small: dict[str, bool],
) -> DataFrame:
    lookup = _lookup(base, dims, spec, hot_keys, policy, small)
    if materialize_lookup and not base.isStreaming:
        lookup = materialize(lookup)
    return lookup


def join_lookup_back(
    base: DataFrame,
    lookup: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    keep: Sequence[str],
    policy: JoinPolicy,
    small: dict[str, bool],
    key_counts: DataFrame | None = None,
    dealt: Sequence[str] = (),
) -> DataFrame:
    """The fact rows of ``base`` enriched from ``lookup``, and by the joins that it does not hold.

    ``key_counts`` may tell the rows of each combination (keys, ``__rows``); otherwise
    the lookup does. ``dealt`` is that of ``apply_joins``.
    """
    keys = lookup_keys(spec, hot_keys)
    attrs = [c for c in lookup.columns if c not in keys and c != COMBINATION_ROWS]
    renamed = lookup.select(*[F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)], *attrs)
    if key_counts is None:
        key_counts = lookup.select(*keys, F.col(COMBINATION_ROWS).alias("__rows")).distinct()
    cur = keyed_join(
        base, renamed, keys, [f"_lk{i}" for i in range(len(keys))], "inner", policy, key_counts=key_counts
    )
    cur = cur.drop(*[f"_lk{i}" for i in range(len(keys))])
    routed = {j.alias for j in hot_joins(spec, hot_keys)}
    others = [j for j in spec.joins if j.alias not in routed]
    cur = apply_joins(cur, spec, others, dims, policy, small, key_source=base, dealt=dealt)
    return cur.select(*[F.col(k) for k in keep], *_output_columns(spec))


def rewrite_applies(spec: JoinSpec, hot_keys: Sequence[str]) -> bool:
    # A filter that looks at the fact row cannot be answered once per key combination.
    plain_only = any(j.how in _FILTER_IN_CONDITION or j.pair_filter for j in spec.joins)
    return bool(hot_joins(spec, hot_keys)) and not plain_only


def skew_aware_join(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
    materialize_lookup: bool = True,
    small: dict[str, bool] | None = None,
) -> DataFrame:
    """Enrich ``fact`` like ``star_join``, routing joins on ``hot_keys`` through a lookup.

    The lookup is written once (``materialize``) so that its size is known
    before choosing how to join it back, and so that a lost task never rebuilds
    it. The join back is inner: for left, inner, semi and anti joins the lookup
    already holds exactly the combinations the plain joins would keep. For any
    choice of hot keys, including none or all, the rows equal ``star_join``'s
    as a multiset.
    """
    if not rewrite_applies(spec, hot_keys):
        return star_join(fact, dims, spec, keep, policy)
    base = fact_frame(fact, spec, keep)
    if small is None:
        small = dimension_sizes(spec, dims, policy)
    lookup = _lookup_frame(base, dims, spec, hot_keys, policy, materialize_lookup, small)
    return join_lookup_back(base, lookup, dims, spec, hot_keys, keep, policy, small)


def skew_aware_stages(
    fact: DataFrame,
    dims: Dimensions,
    spec: JoinSpec,
    hot_keys: Sequence[str],
    keep: Sequence[str] = (),
    policy: JoinPolicy = DEFAULT_POLICY,
) -> tuple[DataFrame | None, DataFrame]:
    """The lookup (as ``build_key_lookup`` shows it) and the result, sharing one lookup.

    The lookup is computed and written once; the result joins that copy back.
    The lookup is ``None`` when the rewrite does not apply (no hot join, or a
    right or full join in the specification).
    """
    if not rewrite_applies(spec, hot_keys):
        return None, star_join(fact, dims, spec, keep, policy)
    base = fact_frame(fact, spec, keep)
    small = _probe(spec, spec.joins, dims, policy)
    lookup = _lookup_frame(base, dims, spec, hot_keys, policy, True, small)
    result = join_lookup_back(base, lookup, dims, spec, hot_keys, keep, policy, small)
    return public_lookup(lookup, spec, hot_keys), result
