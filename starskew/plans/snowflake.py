"""Specifications with joins that start from a dimension instead of the fact."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.operators.joins import DEFAULT_POLICY, JoinPolicy
from starskew.plans.enrich import Dimensions, star_join
from starskew.plans.spec import JoinSpec, SpecError, SpecOutput


def star_of_snowflake(
    sheet: DataFrame, fact_table: str, dims: Dimensions, policy: JoinPolicy = DEFAULT_POLICY
) -> tuple[JoinSpec, dict[str, DataFrame]]:
    """Turn a sheet with joins from dimensions into an ordinary one over wider dimensions.

    Rows whose ``base_table`` is a dimension fetch attributes for its rows. They are
    joined to the dimension, never to the fact, so they come from the very row that
    the fact's join finds, and the fact meets no further table. Their outputs follow the
    fact's own, whatever the order of the sheet's rows.

    Raises ``SpecError``, before any fact data is read, if joins start from a table
    that no row joins or that several joins reach, if they run in a circle, or if one
    of them is not a left join: that would remove rows of the fact.
    """
    base = F.trim("base_table")
    bases = [row[0] for row in sheet.select(base).distinct().collect()]
    specs = {table: JoinSpec.from_dataframe(sheet.where(base.eqNullSafe(F.lit(table)))) for table in bases}
    if fact_table not in specs:
        raise SpecError(f"no row of the sheet starts from {fact_table}")
    wide: dict[str, DataFrame] = {}

    def widened(table: str, above: tuple[str, ...]) -> JoinSpec:
        """The joins that start from ``table``, with what lies behind their tables as attributes of these."""
        spec = specs[table]
        for join in spec.joins:
            if join.table in above:
                raise SpecError(f"joins run in a circle: {' -> '.join((*above, join.table))}")
            if join.table not in specs:
                continue
            if join.table in wide or [other.table for other in spec.joins].count(join.table) > 1:
                raise SpecError(f"several joins reach {join.table}, from which others start")
            behind = widened(join.table, (*above, join.table))
            if any(far.how != "left" for far in behind.joins):
                raise SpecError(f"joins that start from {join.table} must be left joins")
            rows = dims[join.table]
            named = behind.with_output_prefix(f"_{join.alias}_")
            wide[join.table] = star_join(rows, {far.table: wide.get(far.table, dims[far.table]) for far in behind.joins}, named, rows.columns, policy)
            found = tuple(SpecOutput(o.name, n, join.alias) for o, n in zip(behind.outputs, named.output_names, strict=True))
            wider = replace(join, attributes=(*join.attributes, *named.output_names))
            joins = tuple(wider if one.alias == join.alias else one for one in spec.joins)
            spec = replace(spec, joins=joins, outputs=(*spec.outputs, *found))
        return spec

    star = widened(fact_table, (fact_table,))
    unmet = set(specs) - set(wide) - {fact_table}
    if unmet:
        raise SpecError(f"joins start from tables that no row joins: {sorted(map(str, unmet))}")
    if len(set(star.output_names)) < len(star.output_names):
        raise SpecError("an output name is used for different attributes")
    return star, {join.table: wide.get(join.table, dims[join.table]) for join in star.joins}
