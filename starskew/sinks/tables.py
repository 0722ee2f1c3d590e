"""Saving enrichment stages, profile exports and partitioned outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starskew.functions.keys import composite_key
from starskew.sinks.storage import run_id, source_tag


def stage_tag(base_table: str) -> str:
    """Short name of a fact for its stage tables.

    Lower-cased; the first ``_``-separated token is removed, then the last one
    if a ``_`` remains, then outer underscores are trimmed. ``fact_pos_txn``
    gives ``pos``, ``T_Sales_Fact_V1`` gives ``sales_fact``, ``orders`` stays.
    """
    tokens = base_table.lower().rpartition(".")[2].split("_")
    if len(tokens) > 1 and tokens[0]:
        del tokens[0]
    if len(tokens) > 1 and tokens[-1]:
        del tokens[-1]
    return "_".join(tokens).strip("_")


@dataclass(frozen=True)
class StageNames:
    lookup: str
    keyed_lookup: str
    result: str

    @classmethod
    def for_fact(cls, base_table: str, database: str | None = None) -> "StageNames":
        tag = stage_tag(base_table)
        prefix = f"{database}." if database else ""
        return cls(f"{prefix}vw_{tag}_group_by", f"{prefix}final_join_{tag}", f"{prefix}final_opti_{tag}")


def refuse_taken(spark: SparkSession, names: StageNames) -> None:
    """Raise if a table of any of the three names exists."""
    taken = [n for n in (names.lookup, names.keyed_lookup, names.result) if spark.catalog.tableExists(n)]
    if taken:
        raise FileExistsError(f"tables already exist: {taken}; pass overwrite=True to replace them")


def _save(df: DataFrame, name: str, overwrite: bool) -> None:
    df.write.format("parquet").mode("overwrite" if overwrite else "errorifexists").saveAsTable(name)


def keyed_lookup(lookup: DataFrame, hot_keys: Sequence[str]) -> DataFrame:
    """The lookup behind a first column ``concated``: the hot key values, NULL as MISSING, joined by ``_``."""
    return lookup.select(composite_key(list(hot_keys)).alias("concated"), *lookup.columns) if hot_keys else lookup


def materialize_stages(
    spark: SparkSession,
    lookup: DataFrame | None,
    hot_keys: Sequence[str],
    result: DataFrame,
    base_table: str,
    database: str | None = None,
    overwrite: bool = False,
) -> StageNames:
    """Save the lookup, the keyed lookup and the result as tables named after the fact.

    ``vw_<tag>_group_by`` holds the lookup, ``final_join_<tag>`` the same rows
    behind a first column ``concated`` (the hot key values, NULL as MISSING,
    joined by ``_``; kept for readers that expect it, never joined on),
    and ``final_opti_<tag>`` the result. Without a lookup, because no key is hot,
    the first two hold the one combination of no keys, an empty ``concated``. Existing tables are refused before
    anything is written unless ``overwrite``.
    """
    names = StageNames.for_fact(base_table, database)
    if not overwrite:
        refuse_taken(spark, names)
    if lookup is None:
        lookup = spark.range(1).select(F.lit("").alias("concated"))
    _save(lookup, names.lookup, overwrite)
    _save(keyed_lookup(spark.table(names.lookup), hot_keys), names.keyed_lookup, overwrite)
    _save(result, names.result, overwrite)
    return names


def export_profile_csv(
    spark: SparkSession, profile: DataFrame, full_path: str, flagged_path: str, overwrite: bool = False
) -> DataFrame:
    """Write a profile and its flagged rows as CSV folders with a header line.

    The full profile is computed and written once; the flagged rows are read back
    from it, so both folders agree. NULL is an empty field and doubles keep full
    precision. Existing folders are refused unless ``overwrite``. Returns the
    written profile read back with its own schema.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    profile.write.mode(mode).option("header", True).csv(full_path)
    written = spark.read.schema(profile.schema).option("header", True).csv(full_path)
    written.where(F.col("is_skewed")).write.mode(mode).option("header", True).csv(flagged_path)
    return written


def write_partitions(df: DataFrame, path: str, part_cols: Sequence[str], dealt: bool = False) -> None:
    """Write ``df`` partitioned by ``part_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite: partitions absent from ``df`` are left as they
    are, so a rerun of some partitions never touches the others. Rows are first dealt
    by partition, or each task would add a file to every one; adaptive execution deals
    a large partition to several tasks. ``dealt`` tells that each task holds rows of
    few partitions already.
    """
    rows = df if dealt else df.hint("rebalance", *part_cols)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*part_cols)
        .parquet(path)
    )


def _literal(value: Any) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def replace_partition(
    spark: SparkSession, df: DataFrame, path: str, part_cols: Sequence[str], value: Mapping[str, Any]
) -> None:
    """Replace exactly one partition of the partitioned Parquet output at ``path``.

    The output is registered as a catalog table over ``path`` and overwritten
    with a static partition spec: Spark deletes that partition's folder and
    writes ``df``'s rows, even when there are none (an old copy does not
    survive), and no other partition is touched. Values go to the output's columns by
    name, and a frame whose columns or types differ from the output's is refused. ``df`` holds the partition columns too. A NULL value
    cannot be named statically; that partition is replaced by dynamic overwrite.
    """
    if any(value[c] is None for c in part_cols):
        write_partitions(df, path, part_cols)
        return
    data_cols = [c for c in df.columns if c not in part_cols]
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    table = f"starskew_output_{source_tag(path)}"
    ddl = ", ".join(f"`{c}` {fields[c]}" for c in [*data_cols, *part_cols])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in part_cols)}) LOCATION '{path}'"
    )
    held = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}
    if held != fields:
        raise ValueError(f"the output at {path} has columns {held}, not {fields}")
    data_cols = [c for c in held if c not in part_cols]
    view = f"starskew_rows_{run_id()}"
    df.select(*data_cols).createOrReplaceTempView(view)
    try:
        static = ", ".join(f"`{c}` = {_literal(value[c])}" for c in part_cols)
        cols = ", ".join(f"`{c}`" for c in data_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({static}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
