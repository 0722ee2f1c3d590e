"""The join specification: one row per dimension attribute to fetch.

Columns (all text): ``base_table``, ``join_type``, ``join_table``,
``join_column_source`` (fact key), ``join_column_target`` (dimension key),
``final_select_column`` (attribute), ``filter_join`` (predicate over the
dimension's columns) and the optional ``join_alias`` and ``output_name``.

Cells are trimmed and blank cells are NULL; ``join_type`` ignores case. Rows
sharing a ``join_alias`` form one join (several keys make a multi-column join);
rows without an alias are grouped by identical join clauses. A row whose
``join_table`` is the fact itself passes the fact column named in
``final_select_column`` through. Output columns follow the row order and are
named ``output_name`` or else ``final_select_column``.

The specification is configuration: it is validated with Spark, then its few
rows are brought to the driver to shape the plan. No fact data is read here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starskew.operators.joins import JOIN_TYPES, spark_join_type
from starskew.operators.periods import PeriodBins

REQUIRED_COLUMNS = (
    "base_table",
    "join_type",
    "join_table",
    "join_column_source",
    "join_column_target",
    "final_select_column",
    "filter_join",
)
OPTIONAL_COLUMNS = ("join_alias", "output_name")
SPEC_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS


_SEMI_ANTI = ("semi", "left semi", "anti", "left anti")


class SpecError(ValueError):
    """The specification cannot drive an enrichment."""


@dataclass(frozen=True)
class SpecJoin:
    """One join of the fact to a dimension."""

    alias: str
    table: str
    how: str  # Spark join type
    source_keys: tuple[str, ...]
    target_keys: tuple[str, ...]
    filter: str | None
    attributes: tuple[str, ...]
    # A condition over the fact's columns and ``dim.<column>``, and those dimension columns.
    pair_filter: str | None = None
    pair_columns: tuple[str, ...] = ()
    # Narrows the search where keys have many periods of validity.
    bins: PeriodBins | None = None


@dataclass(frozen=True)
class SpecOutput:
    """One output column: a dimension attribute or a fact column passed through."""

    name: str
    column: str
    join_alias: str | None  # None for a fact column


@dataclass(frozen=True)
class JoinSpec:
    base_table: str
    joins: tuple[SpecJoin, ...]
    outputs: tuple[SpecOutput, ...]
    source_columns: tuple[str, ...]

    @property
    def output_names(self) -> list[str]:
        return [o.name for o in self.outputs]

    def join(self, alias: str) -> SpecJoin:
        for j in self.joins:
            if j.alias == alias:
                return j
        raise KeyError(alias)

    def fact_columns(self) -> list[str]:
        """Fact columns the enrichment needs: join keys and passed-through columns."""
        cols: list[str] = []
        for j in self.joins:
            cols += [k for k in j.source_keys if k not in cols]
        cols += [o.column for o in self.outputs if o.join_alias is None and o.column not in cols]
        return cols

    def with_join_type(self, how: str) -> "JoinSpec":
        """The same specification with every join made ``how`` (a Spark join type)."""
        return replace(self, joins=tuple(replace(j, how=how) for j in self.joins))

    def with_output_prefix(self, prefix: str) -> "JoinSpec":
        """The same specification with every output name behind ``prefix``."""
        return replace(self, outputs=tuple(replace(o, name=prefix + o.name) for o in self.outputs))

    def with_pair_filter(
        self, alias: str, condition: str, dim_columns: Sequence[str], bins: PeriodBins | None = None
    ) -> "JoinSpec":
        """The same specification with the filter of join ``alias`` replaced by one over both rows.

        ``condition`` is SQL over the fact's columns and ``dim.<column>`` for each of
        ``dim_columns``, e.g. ``dim.valid_from <= event_ts``. The fact columns that
        it names must be among those the enrichment keeps. ``bins`` (``period_bins``) may
        be given if no row matches on a day outside its dimension row's period.
        """
        changed = replace(
            self.join(alias), filter=None, pair_filter=condition, pair_columns=tuple(dim_columns), bins=bins
        )
        return replace(self, joins=tuple(changed if j.alias == alias else j for j in self.joins))

    @classmethod
    def from_dataframe(cls, spec_df: DataFrame) -> "JoinSpec":
        """Validate ``spec_df`` and build the specification.

        Raises ``SpecError`` naming every rejected row, so a bad sheet stops the
        enrichment before any fact data is read.
        """
        rows = sorted(_checked_spec(spec_df).collect(), key=lambda r: r["spec_row"])
        rejected = [r for r in rows if r["status"] == "rejected"]
        if rejected:
            lines = "; ".join(f"{r['join_table']}.{r['final_select_column']}: {r['reason']}" for r in rejected)
            raise SpecError(f"join specification rejected: {lines}")
        return cls._from_rows([r.asDict() for r in rows])

    @classmethod
    def _from_rows(cls, rows: Sequence[dict]) -> "JoinSpec":
        base = rows[0]["base_table"] if rows else None
        groups: dict[str, dict] = {}
        outputs: list[SpecOutput] = []
        sources: list[str] = []
        seen: set[tuple] = set()
        for r in rows:
            content = tuple(r[c] for c in SPEC_COLUMNS)
            if content in seen:
                continue  # an exact copy of an earlier row asks for nothing new
            seen.add(content)
            src = r["join_column_source"]
            if src is not None and src not in sources:
                sources.append(src)
            if r["join_table"] == base:
                if r["final_select_column"] is not None:
                    name = r["output_name"] or r["final_select_column"]
                    outputs.append(SpecOutput(name, r["final_select_column"], None))
                continue
            alias = r["join_alias"] or _implicit_alias(r)
            g = groups.setdefault(
                alias,
                {"table": r["join_table"], "type": spark_join_type(r["join_type"]), "keys": [], "filters": [], "attrs": []},
            )
            if g["table"] != r["join_table"] or g["type"] != spark_join_type(r["join_type"]):
                raise SpecError(f"rows of join {alias!r} name different tables or join types")
            pair = (r["join_column_source"], r["join_column_target"])
            if pair not in g["keys"]:
                g["keys"].append(pair)
            if r["filter_join"] is not None and r["filter_join"] not in g["filters"]:
                g["filters"].append(r["filter_join"])
            if r["final_select_column"] is not None:
                if r["final_select_column"] not in g["attrs"]:
                    g["attrs"].append(r["final_select_column"])
                name = r["output_name"] or r["final_select_column"]
                outputs.append(SpecOutput(name, r["final_select_column"], alias))
        joins = []
        for alias, g in groups.items():
            flt = " AND ".join(f"({f})" for f in g["filters"]) or None
            joins.append(
                SpecJoin(
                    alias,
                    g["table"],
                    g["type"],
                    tuple(k for k, _ in g["keys"]),
                    tuple(t for _, t in g["keys"]),
                    flt,
                    tuple(g["attrs"]),
                )
            )
        return cls(base, tuple(joins), tuple(outputs), tuple(sources))


def _implicit_alias(row: dict) -> str:
    parts = [row["join_table"], row["join_type"], row["join_column_source"], row["join_column_target"], row["filter_join"]]
    return "|".join("" if p is None else str(p).lower() if i == 1 else str(p) for i, p in enumerate(parts))


def _clean(c: str) -> F.Column:
    trimmed = F.trim(F.col(c).cast("string"))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def normalized_spec(spec_df: DataFrame) -> DataFrame:
    """Trimmed cells, blank as NULL, the optional columns added, and ``spec_row``.

    ``spec_row`` keeps the sheet's row order. Fails at once if a required
    header is missing.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in spec_df.columns]
    if missing:
        raise SpecError(f"join specification lacks columns {missing}")
    numbered = spec_df.withColumn("spec_row", F.monotonically_increasing_id())
    cols = [
        (_clean(c) if c in spec_df.columns else F.lit(None).cast("string")).alias(c) for c in SPEC_COLUMNS
    ]
    return numbered.select("spec_row", *cols)


def _checked_spec(spec_df: DataFrame) -> DataFrame:
    """The normalized sheet with ``status`` and ``reason``.

    Raises ``SpecError`` if the rows name more than one base table.
    """
    n = normalized_spec(spec_df)
    base, last = n.agg(F.min("base_table"), F.max("base_table")).first()
    if base != last:
        raise SpecError("base_table differs between rows of the join specification")
    jt = F.regexp_replace(F.lower(F.col("join_type")), r"\s+", " ")
    is_fact = F.coalesce(F.col("join_table") == F.lit(base), F.lit(False))
    out_name = F.coalesce(F.col("output_name"), F.col("final_select_column"))
    # Exact copies of a row (equal in every trimmed cell) are one request; only
    # different rows sharing an output name clash.
    content = F.struct(*[F.col(c) for c in SPEC_COLUMNS])
    n = n.withColumn("__name", out_name).withColumn(
        "__uses", F.size(F.collect_set(content).over(Window.partitionBy("__name")))
    )
    known = jt.isin(*JOIN_TYPES.keys())
    reason = (
        F.when(F.col("join_table").isNull(), F.lit("join_table is blank"))
        .when(
            ~is_fact & (F.col("join_column_source").isNull() | F.col("join_column_target").isNull()),
            F.lit("a dimension row needs join_column_source and join_column_target"),
        )
        .when(
            ~(F.col("join_type").isNull() & is_fact) & ~F.coalesce(known, F.lit(False)),
            F.lit("unknown join type"),
        )
        .when(
            F.coalesce(jt.isin(*_SEMI_ANTI), F.lit(False)) & F.col("final_select_column").isNotNull(),
            F.lit("a semi or anti join returns no attributes"),
        )
        .when(F.col("__name").isNotNull() & (F.col("__uses") > 1), F.lit("output name used by another row"))
    )
    status = F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    return n.select("spec_row", *SPEC_COLUMNS, status.alias("status"), reason.alias("reason"))


def validate_join_spec(spec_df: DataFrame) -> DataFrame:
    """Report for every row whether it is usable and why not.

    A row is rejected when its ``join_table`` is blank; when it names a dimension
    but lacks ``join_column_source`` or ``join_column_target``; when its join type
    is unknown (a blank type is allowed only on a row naming the fact); when a
    semi or anti join names an attribute; or when its output name is also
    a different row's (exact copies of one row are one request and do not clash).
    Fails outright when the sheet names more than one base table. Columns:
    join_alias, join_table, final_select_column, output_name, status, reason.
    """
    return _checked_spec(spec_df).orderBy("spec_row").select(
        "join_alias", "join_table", "final_select_column", "output_name", "status", "reason"
    )
